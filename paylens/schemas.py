"""Column names, types and file name patterns of the payment data.

Source files are parsed by position, so column order is part of the format.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

PHYSICIAN_ID = "physician_profile_id"
RECORD_ID = "record_id"
AMOUNT = "total_amount_of_payment_usdollars"
INVESTED = "total_amount_invested_usdollars"
DISPUTE_STATUS = "dispute_status_for_publication"
PAYMENT_DATE = "date_of_payment"
PUBLICATION_DATE = "payment_publication_date"

# The nine feature table columns in schema order, and the six used as model inputs.
LABEL = "disputed"
FEATURES = (
    "physician",
    "specialty",
    "recipient_type",
    "drug",
    LABEL,
    "state",
    "zip",
    "pay_month",
    "amount",
)
MODEL_INPUTS = ("specialty", "recipient_type", "drug", "state", "pay_month", "amount")

# Numeric columns in the source files. All others are strings, including IDs and dates.
_NUMERIC_TYPES = {
    AMOUNT: DecimalType(10, 2),
    "number_of_payments_included": IntegerType(),
    INVESTED: DecimalType(18, 3),
    "value_of_interest": DecimalType(18, 3),
}


@dataclass(frozen=True)
class FileLayout:
    """The layout and target table of one type of source file."""

    name: str
    table: str
    file_pattern: str
    amount: str
    columns: tuple[str, ...]

    @cached_property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _NUMERIC_TYPES.get(name, StringType()))
                for name in self.columns
            ]
        )


# Column groups shared across layouts, in file order. Repeating groups have five slots.
_SLOTS = range(1, 6)
_NAME_PARTS = ("profile_id", "first_name", "middle_name", "last_name", "name_suffix")
_ADDRESS_PARTS = (
    "street_address_line1",
    "street_address_line2",
    "city",
    "state",
    "zip_code",
    "country",
    "province",
    "postal_code",
)
_PRACTICE_PARTS = ("primary_type", "specialty")
_LICENSE_PARTS = tuple(f"license_state_code{slot}" for slot in _SLOTS)
_PRODUCT_PARTS = (
    "covered_or_noncovered_indicator",
    "product_type",
    "product_category",
    "product_name",
    "associated_drug_ndc",
)

_HOSPITAL = ("teaching_hospital_ccn", "teaching_hospital_id", "teaching_hospital_name")
_PHYSICIAN = tuple(f"physician_{part}" for part in _NAME_PARTS)
_ADDRESS = tuple(f"recipient_{part}" for part in _ADDRESS_PARTS)
_PRACTICE = tuple(f"physician_{part}" for part in _PRACTICE_PARTS)
_LICENSES = tuple(f"physician_{part}" for part in _LICENSE_PARTS)
_PAYER = ("submitter_name", "payer_id", "payer_name", "payer_state", "payer_country")
_PRODUCTS = tuple(f"{part}_{slot}" for slot in _SLOTS for part in _PRODUCT_PARTS)
_INVESTIGATORS = tuple(
    f"pi_{slot}_{part}"
    for slot in _SLOTS
    for part in _NAME_PARTS + _ADDRESS_PARTS + _PRACTICE_PARTS + _LICENSE_PARTS
)

GENERAL = FileLayout(
    name="general",
    table="general_payments",
    file_pattern="OP_DTL_GNRL_P*.csv",
    amount=AMOUNT,
    columns=(
        "change_type",
        "covered_recipient_type",
        *_HOSPITAL,
        *_PHYSICIAN,
        *_ADDRESS,
        *_PRACTICE,
        *_LICENSES,
        *_PAYER,
        AMOUNT,
        PAYMENT_DATE,
        "number_of_payments_included",
        "form_of_payment",
        "nature_of_payment",
        "city_of_travel",
        "state_of_travel",
        "country_of_travel",
        "physician_ownership_indicator",
        "third_party_recipient_indicator",
        "name_of_third_party_entity",
        "charity_indicator",
        "third_party_equals_recipient",
        "contextual_information",
        "delay_in_publication_indicator",
        RECORD_ID,
        DISPUTE_STATUS,
        "related_product_indicator",
        *_PRODUCTS,
        "program_year",
        PUBLICATION_DATE,
    ),
)

RESEARCH = FileLayout(
    name="research",
    table="research_payments",
    file_pattern="OP_DTL_RSRCH_P*.csv",
    amount=AMOUNT,
    columns=(
        "change_type",
        "covered_recipient_type",
        "noncovered_recipient_entity_name",
        *_HOSPITAL,
        *_PHYSICIAN,
        *_ADDRESS,
        *_PRACTICE,
        *_LICENSES,
        *_INVESTIGATORS,
        *_PAYER,
        "related_product_indicator",
        *_PRODUCTS,
        AMOUNT,
        PAYMENT_DATE,
        "form_of_payment",
        *(f"expenditure_category{slot}" for slot in range(1, 7)),
        "preclinical_research_indicator",
        "delay_in_publication_indicator",
        "name_of_study",
        DISPUTE_STATUS,
        RECORD_ID,
        "program_year",
        PUBLICATION_DATE,
        "clinicaltrials_gov_identifier",
        "research_information_link",
        "context_of_research",
    ),
)

OWNERSHIP = FileLayout(
    name="ownership",
    table="ownership_interests",
    file_pattern="*OWNRSHP_*.csv",
    amount=INVESTED,
    columns=(
        "change_type",
        *_PHYSICIAN,
        *_ADDRESS,
        *_PRACTICE,
        RECORD_ID,
        "program_year",
        INVESTED,
        "value_of_interest",
        "terms_of_interest",
        *_PAYER,
        DISPUTE_STATUS,
        "interest_held_by",
        PUBLICATION_DATE,
    ),
)

LAYOUTS = (GENERAL, RESEARCH, OWNERSHIP)

# The declared schema of each table in a data directory.
TABLE_SCHEMAS = {
    **{layout.table: layout.schema for layout in LAYOUTS},
    "payment_file_lines": "file_name string, line_no bigint, line_text string",
    "scoring_requests": "idx string, "
    + ", ".join(f"{name} double" for name in MODEL_INPUTS),
    "past_run_scores": "run_id bigint, disputed int, probability double",
}
