"""Column names and reserved values shared by all parties to a record linkage."""

# Person table schema: a unique row number, the data owner's record ID and six attributes.
ROW_NO = "row_no"
ID = "ncid"
ATTRIBUTES = (
    "last_name",
    "first_name",
    "midl_name",
    "street_name",
    "res_city_desc",
    "birth_age",
)
NAME_ATTRIBUTES = ATTRIBUTES[:3]

# Reserved ID that marks a decoy row in a published file. Real records must not use it.
DECOY_ID = "Fake Index"

# Spark's default name for a CSV file's unnamed first column, which holds a row index.
ROW_INDEX = "_c0"
