"""Declared schemas and the named column sets the jobs select.

Types are declared, never inferred: inference would turn postcode text such as
``0812`` into the number 812 and strip a mobile number's leading zero.
"""

from pyspark.sql import types as T

CUSTOMER_RECORDS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("CustomerListID", T.IntegerType()),
        T.StructField("Salutation", T.StringType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("DateOfBirth", T.StringType()),
        T.StructField("EmailAddress", T.StringType()),
        T.StructField("Postcode", T.StringType()),
        T.StructField("MobilePhone", T.StringType()),
        T.StructField("HomePhone", T.StringType()),
        T.StructField("WorkPhone", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("CountryName", T.StringType()),
        T.StructField("CreatedDate", T.TimestampNTZType()),
        T.StructField("ModifiedDate", T.TimestampNTZType()),
    ]
)

SALES_FACTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("SalesCustomerID", T.LongType()),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("sales_amt", T.DecimalType(18, 2)),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

LOOKUP_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_RECORDS.fields]

# The contact columns the enrichment job keeps before it adds its own.
CONTACT_COLUMNS = [
    "CustomerID",
    "Salutation",
    "FirstName",
    "LastName",
    "DateOfBirth",
    "EmailAddress",
    "Postcode",
    "MobilePhone",
    "HomePhone",
    "WorkPhone",
    "CustomerListID",
]

ENRICHED_COLUMNS = CONTACT_COLUMNS + [
    "Age",
    "Gender",
    "EmailDomain",
    "EmailPrefix",
    "EmailType",
    "isTester",
    "Education",
    "StudentOrStaff",
    "Business",
]

TESTER_REVIEW_COLUMNS = [
    "CustomerID",
    "Salutation",
    "FirstName",
    "LastName",
    "Gender",
    "DateOfBirth",
    "Age",
    "EmailAddress",
    "Business",
    "EmailType",
    "Education",
    "StudentOrStaff",
    "isTester",
]

SCORE_COLUMNS = ["CustomerID", "affl_score", "income", "bias_score", "max_spend", "purch_score"]

EXPORT_COLUMNS = [
    "CustomerID",
    "Salutation",
    "Gender_Title",
    "FirstName",
    "LastName",
    "DateOfBirth",
    "CreatedDate",
    "ModifiedDate",
    "EmailAddress",
    "University",
    "isStudentOrStaff",
    "State",
    "City",
    "Postcode",
    "CountryName",
    "MobilePhone",
    "HomePhone",
    "WorkPhone",
]
