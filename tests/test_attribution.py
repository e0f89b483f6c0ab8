from paylens.operators import attribution
from paylens.schemas import OWNERSHIP, RESEARCH
from tests.builders import payments
from tests.comparing import assert_same_rows


def test_investigator_is_credited_once_per_payment(spark):
    rows = [
        {
            "physician": "a",
            "pi_1_profile_id": "a",
            "pi_5_profile_id": "b",
            "amount": 10,
        },
        {"physician": "", "pi_2_profile_id": "b", "pi_3_profile_id": "b", "amount": 5},
        {"pi_1_profile_id": "", "pi_4_profile_id": "a"},
    ]
    totals_df = attribution.research_by_investigator(payments(spark, rows, RESEARCH))
    assert_same_rows(totals_df, [("a", 1, 10, 1, None), ("b", 0, None, 2, 15)])


def test_conflict_requires_ownership_and_payment(spark):
    def build_rows(*triples):
        return [
            dict(zip(("physician", "payer_id", "amount"), triple)) for triple in triples
        ]

    general_rows = build_rows(
        ("a", "x", 1), ("a", "x", 1), ("a", None, 6), ("c", "x", 0), ("", "x", 1)
    )
    ownership_rows = build_rows(
        ("a", "x", 2), ("a", "x", 3), ("a", "y", 1), *((id_, "x", None) for id_ in "bc")
    )
    conflicts = attribution.conflicts_of_interest(
        payments(spark, general_rows),
        payments(spark, build_rows(("b", "x", 7)), RESEARCH),
        payments(spark, ownership_rows + build_rows(("", "x", 1)), OWNERSHIP),
    )
    assert_same_rows(
        conflicts,
        [
            ("a", "x", 2, 2, 0, 5, 2, None, 0.25),
            ("b", "x", 1, 0, 1, None, None, 7, None),
            ("c", "x", 1, 1, 0, None, 0, None, None),
        ],
    )
