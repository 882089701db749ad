"""Declared schemas of the raw feeds and of the cleaned tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_BRANCH = _struct(
    ("branch_code", LongType()),
    ("branch_name", StringType()),
    ("branch_street", StringType()),
    ("branch_city", StringType()),
    ("branch_state", StringType()),
    ("branch_zip", LongType()),
    ("branch_phone", StringType()),
    ("last_updated", StringType()),
)

RAW_CUSTOMER = _struct(
    ("ssn", LongType()),
    ("first_name", StringType()),
    ("middle_name", StringType()),
    ("last_name", StringType()),
    ("credit_card_no", StringType()),
    ("street_name", StringType()),
    ("apt_no", StringType()),
    ("cust_city", StringType()),
    ("cust_state", StringType()),
    ("cust_country", StringType()),
    ("cust_zip", StringType()),
    ("cust_phone", LongType()),
    ("cust_email", StringType()),
    ("last_updated", StringType()),
)

RAW_TRANSACTION = _struct(
    ("transaction_id", LongType()),
    ("credit_card_no", StringType()),
    ("cust_ssn", LongType()),
    ("branch_code", LongType()),
    ("transaction_type", StringType()),
    ("transaction_value", DoubleType()),
    ("year", LongType()),
    ("month", LongType()),
    ("day", LongType()),
    ("received_at", TimestampType()),
)

RAW_LOAN_PAGE = _struct(
    ("page_url", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

RAW_ZIP_CHANGE = _struct(
    ("request_id", LongType()),
    ("first_name", StringType()),
    ("ssn_last4", StringType()),
    ("new_zip", StringType()),
    ("requested_at", TimestampType()),
)

RAW_LOAN_SUBMISSION = _struct(
    ("submission_id", LongType()),
    ("application_id", StringType()),
    ("submitted_at", TimestampType()),
)

BRANCH = _struct(
    ("branch_code", LongType()),
    ("branch_name", StringType()),
    ("branch_street", StringType()),
    ("branch_city", StringType()),
    ("branch_state", StringType()),
    ("branch_zip", StringType()),
    ("branch_phone", StringType()),
    ("last_updated", StringType()),
)

CUSTOMER = _struct(
    ("ssn", LongType()),
    ("first_name", StringType()),
    ("middle_name", StringType()),
    ("last_name", StringType()),
    ("credit_card_no", StringType()),
    ("cust_city", StringType()),
    ("cust_state", StringType()),
    ("cust_country", StringType()),
    ("cust_zip", StringType()),
    ("cust_phone", StringType()),
    ("cust_email", StringType()),
    ("last_updated", StringType()),
    ("full_street_address", StringType()),
)

TRANSACTION = _struct(
    ("transaction_id", LongType()),
    ("credit_card_no", StringType()),
    ("cust_ssn", LongType()),
    ("branch_code", LongType()),
    ("transaction_type", StringType()),
    ("transaction_value", MONEY),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("timeid", StringType()),
    ("transaction_date", DateType()),
    ("received_at", TimestampType()),
)

# Application object fields as the loan service spells them, with the types they are kept as.
LOAN_FIELDS = (
    ("Application_ID", "application_id", StringType()),
    ("Gender", "gender", StringType()),
    ("Married", "married", StringType()),
    ("Dependents", "dependents", StringType()),
    ("Education", "education", StringType()),
    ("Self_Employed", "self_employed", StringType()),
    ("Credit_History", "credit_history", IntegerType()),
    ("Property_Area", "property_area", StringType()),
    ("Income", "income", StringType()),
    ("Application_Status", "application_status", StringType()),
)

LOAN = _struct(*[(name, dtype) for _, name, dtype in LOAN_FIELDS])

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]
BRANCH_COLUMNS = [f.name for f in BRANCH.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]
LOAN_COLUMNS = [f.name for f in LOAN.fields]
