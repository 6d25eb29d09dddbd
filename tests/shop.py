"""Sample dataset of eight synthetic order lines, small enough to verify every metric by hand.

Covers an accented character, a quoted comma and quote, a short postal code, half cents, a free
item, a renamed product, duplicate product and customer names, a tie and missing months.
"""

from pyspark.sql.functions import col, lit, when

from salesmart.schema import LINE_HEADERS

HEADER = ",".join(LINE_HEADERS.values())

_ORDERS = {
    1: "O-1,1/4/2014,1/7/2014,Standard Class,C-1,Zoé Marsh,Consumer,Testland,Salem,North,1970,East",
    2: "O-2,3/10/2014,3/10/2014,Same Day,C-2,Kit Vale,Corporate,Testland,Reno,Dunes,89501,West",
    3: "O-3,04/01/2014,4/3/2014,First Class,C-3,Kit Vale,Corporate,Testland,Reno,Dunes,89501,West",
    4: "O-4,1/5/2015,1/9/2015,Second Class,C-1,Zoé Marsh,Consumer,Testland,Alba,Mesa,73301,Central",
}
_ITEMS = [
    (1, 'P-1,Furniture,Tables,"Table 48"", oak",100.005,1,0,-10.005'),
    (1, "P-2,Technology,Phones,Handset,49.995,2,0.2,5"),
    (2, "P-1,Furniture,Tables,Bench,200,2,0.1,-20"),
    (2, "P-3,Technology,Phones,Handset,100,1,0,30"),
    (3, "P-4,Technology,Copiers,Copier,150,1,0,45"),
    (3, "P-5,Office Supplies,Paper,Ream,0,1,0.8,0"),
    (4, "P-5,Office Supplies,Paper,Ream,300,10,0,90"),
    (4, "P-1,Furniture,Tables,Bench,600,6,0,10"),
]
RECORDS = [
    f"{row_id},{_ORDERS[order]},{item}"
    for row_id, (order, item) in enumerate(_ITEMS, start=1)
]
EXPORT_CSV = "\r\n".join([HEADER, *RECORDS, ""])


def build_export_bytes(*records, line_end="\n"):
    """Return a Latin-1 encoded CSV export containing the header and the given records."""
    return line_end.join([HEADER, *records]).encode("latin-1")


def inject_defect(df, key_value, **overrides):
    """Override column values in rows whose first column equals ``key_value``."""
    is_target_row = col(df.columns[0]) == key_value
    for column, value in overrides.items():
        defect = lit(value).cast(df.schema[column].dataType)
        df = df.withColumn(column, when(is_target_row, defect).otherwise(col(column)))
    return df
