from paylens.cli import main

main()
