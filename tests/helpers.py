"""Builders for small raw sale tables used across tests."""

from ledgerlark import sales

RAW_DDL = "src_file string, line_no bigint, " + ", ".join(f"{c} string" for c in sales.RAW_FIELDS)


def raw_row(src_file="landing/2024/01/05/a.csv", line_no=2, **fields):
    """A made-up raw sale line for tests; ``fields`` override its values."""
    base = {
        "Order_ID": "1", "Gender_Category": "Men", "Product_Line": "Running", "Product_Name": "Stride Flux 3",
        "Size": "M", "Units_Sold": "2", "MRP": "100.0", "Discount_Applied": "0.1", "Revenue": "180.0",
        "Order_Date": "2024-01-03", "Sales_Channel": "Online", "Region": "Pune", "Profit": "10.0",
    }
    base.update(fields)
    return (src_file, line_no, *[base[c] for c in sales.RAW_FIELDS])


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)
