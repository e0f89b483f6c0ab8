"""Operators that turn raw text into training data for language models.

A document table has the columns ``doc_id`` (an integer) and ``text``, plus any extra columns.
Unless an operator documents otherwise:

* Null text is treated as empty, and empty input produces empty output.
* Invalid UTF-8 bytes are treated as U+FFFD in character-level operations.
* Text is never truncated. Task memory scales with the task's longest text, not with corpus size.
* A document is identified by both its id and its text, so rows that share only an id are distinct
  documents. "Earliest" means the smallest id. Null ids sort last, and a hash of the text breaks
  ties.
* Extra columns pass through, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
