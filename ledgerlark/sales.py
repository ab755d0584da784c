"""The sales preset: field names, rule labels and report labels.

Operators take column names as arguments; this module holds the values the
sales jobs pass to them, in one place.
"""

# The 13 fields of a point-of-sale line, in file order.
RAW_FIELDS = (
    "Order_ID", "Gender_Category", "Product_Line", "Product_Name", "Size",
    "Units_Sold", "MRP", "Discount_Applied", "Revenue", "Order_Date",
    "Sales_Channel", "Region", "Profit",
)

# Where each raw line came from; together they order the input.
LINEAGE = ("src_file", "line_no")

# Text fields that are trimmed and title-cased (Size is only trimmed and
# Region is mapped to a canonical city).
TITLE_FIELDS = ("Gender_Category", "Product_Line", "Product_Name", "Sales_Channel")

# Measures typed from text.
MEASURES = ("Units_Sold", "MRP", "Discount_Applied", "Revenue", "Profit")

# Repair flags set by cleaning, in table order.
REPAIR_FLAGS = (
    "Units_Was_Missing", "Units_Was_Invalid", "MRP_Was_Missing",
    "Discount_Was_Missing", "Discount_Was_Invalid", "Date_Was_Missing",
)

# Rejection-rule labels, in the order they are joined into rejection_reason.
MISSING_UNITS = "Missing Units_Sold"
MISSING_MRP = "Missing MRP"
MISSING_DISCOUNT = "Missing Discount"
MISSING_CALCULATED = "Missing Calculated Revenue"
MISSING_DATE = "Missing Order Date"
INVALID_UNITS = "Invalid Units_Sold"
INVALID_MRP = "Invalid MRP"
INVALID_DISCOUNT = "Invalid Discount"
NEGATIVE_REVENUE = "Negative Revenue"

# Warning label for an order number used on more than one row.
DUPLICATE_ORDER = "Duplicate Order_ID"

# Repair notes, in the order they are joined into audit_note.
NOTE_UNITS_IMPUTED = "Units Imputed in V1"
NOTE_UNITS_CORRECTED = "Invalid Units Corrected in V1"
NOTE_MRP_IMPUTED = "MRP Imputed in V1"
NOTE_DISCOUNT_IMPUTED = "Discount Imputed in V1"
NOTE_DISCOUNT_CORRECTED = "Invalid Discount Corrected in V1"

# Record statuses, by precedence.
REJECTED, WARNING, VALID = "Rejected", "Warning", "Valid"

# Fields whose missing values the raw audit counts, in report order.
AUDIT_MISSING_FIELDS = (
    "Order_ID", "Region", "Product_Line", "Sales_Channel", "Gender_Category",
    "Units_Sold", "MRP", "Discount_Applied", "Revenue", "Profit",
)

# Column order of the cleaned table.
CLEANED_COLUMNS = (
    ("Sales_ID",) + RAW_FIELDS + ("Original_Revenue",) + REPAIR_FLAGS
    + ("Calculated_Revenue", "Revenue_Difference", "Revenue_Match")
)

# Columns validation adds after the cleaned ones.
VALIDATION_COLUMNS = (
    "rejection_reason", "warning_reason", "audit_note",
    "Duplicate_Order_ID", "Revenue_Mismatch", "Record_Status",
)

# Columns of the sales fact table.
FACT_COLUMNS = (
    "Sales_ID", "Order_ID", "Product_ID", "Region_ID", "Channel_ID", "Date_ID",
    "Units_Sold", "MRP", "Discount_Applied", "Calculated_Revenue", "Profit",
)
