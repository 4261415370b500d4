"""A hand-made nine-order shard set with worked-out expected results.

Every value is made up for the tests.  Each order pins down one rule:

o0  short shard: padded with NULLs, then removed by cleaning
o1  fan-out (2 lines, one product listed in both product shards, 2 payments);
    60 h rounds up to 3 days; late on the promised day
o2  mixed case; month boundary; delivery exactly at midnight is on time
o3  approved before purchase; no estimate; 35 h 59 min rounds down
o4  canceled but delivered, so it survives cleaning
o5  no delivery time: removed
o6  no city: removed by the strict filter, kept by the core filter
o7  no payment: lost in the inner join
o8  no category: removed
"""

from __future__ import annotations

import csv
import decimal
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq

from orderlens import schemas

SHARDS_CSV = {
    "customers_a": """customer_id,customer_zip_code_prefix,customer_city,customer_state
c1,01001,Recife,PE
""",
    "customers_b": """customer_id,customer_zip_code_prefix,customer_city,customer_state
c2,02002,recife,pe
c3,03003,Natal,RN
c4,04004,,RN
""",
    "orders_a": """order_id,customer_id,order_purchase_timestamp,order_approved_at
o0,c1,2018-01-01 09:00:00,2018-01-01 09:10:00
""",
    "orders_b": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_timestamp,order_estimated_delivery_date
o1,c1,delivered,2018-01-05 10:00:00,2018-01-05 10:05:59,2018-01-07 22:00:00,2018-01-07
o2,c1,Delivered,2018-01-31 23:59:59,2018-02-01 00:05:59,2018-02-03 00:00:00,2018-02-03
o3,c2,delivered,2018-02-10 08:00:00,2018-02-10 07:59:00,2018-02-11 19:59:59,
o4,c3,canceled,2018-02-15 12:00:00,2018-02-15 12:00:00,2018-02-25 12:00:00,2018-02-20
o5,c3,shipped,2018-03-01 12:00:00,2018-03-01 13:00:00,,2018-03-10
o6,c4,delivered,2018-03-02 12:00:00,2018-03-02 13:00:00,2018-03-05 12:00:00,2018-03-10
o7,c3,delivered,2018-03-03 12:00:00,2018-03-03 13:00:00,2018-03-06 12:00:00,2018-03-10
o8,c3,delivered,2018-03-04 12:00:00,2018-03-04 13:00:00,2018-03-07 12:00:00,2018-03-10
""",
    "order_items_a": """order_id,product_id,seller_id,price,shipping_charges
o0,p2,s1,10.00,1.00
""",
    "order_items_b": """order_id,product_id,seller_id,price,shipping_charges
o1,p1,s1,60.00,5.00
o1,p2,s2,50.00,5.00
o2,p2,s2,45.00,5.01
o3,p3,s1,25.00,5.00
o4,p2,s2,35.00,5.00
o5,p2,s2,10.00,1.00
o6,p2,s2,10.00,1.00
o7,p2,s2,10.00,1.00
o8,p4,s1,10.00,1.00
""",
    "products_a": """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,toys,500,20,10,15
""",
    "products_b": """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,toys,500,20,10,15
p2,books,300,21,3,14
p3,Toys,,,,
p4,,100,5,5,5
""",
    "payments_a": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o0,1,wallet,1,11.00
""",
    "payments_b": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,2,100.00
o1,2,voucher,1,20.00
o2,1,Credit_Card,1,50.01
o3,1,wallet,1,30.00
o4,1,wallet,1,40.00
o5,1,wallet,1,11.00
o6,1,wallet,1,11.00
o8,1,wallet,1,11.00
""",
}


def _arrow_type(dtype):
    name = dtype.simpleString()
    if name == "string":
        return pa.string()
    if name == "int":
        return pa.int32()
    if name.startswith("decimal"):
        return pa.decimal128(10, 2)
    raise ValueError(name)


def _convert(value: str, arrow_type):
    if value == "":
        return None if arrow_type != pa.string() else None
    if arrow_type == pa.int32():
        return int(value)
    if isinstance(arrow_type, pa.Decimal128Type):
        return decimal.Decimal(value)
    return value


def write_table(folder: str, name: str, rows: list[dict]) -> None:
    """Write rows as `<folder>/<name>.parquet` with the shard's raw types."""
    schema = schemas.RAW_SHARDS[name.split("-")[0]]
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    columns = {f.name: [r[f.name] for r in rows] for f in schema.fields}
    pq.write_table(pa.table(columns, schema=arrow_schema), os.path.join(folder, f"{name}.parquet"))


def write_fixture(folder: str) -> str:
    """Write the ten fixture shards as Parquet under `folder`; empty CSV
    fields become NULL."""
    for name, text in SHARDS_CSV.items():
        schema = schemas.RAW_SHARDS[name]
        arrow_types = {f.name: _arrow_type(f.dataType) for f in schema.fields}
        rows = [
            {k: _convert(v, arrow_types[k]) for k, v in row.items()} for row in csv.DictReader(io.StringIO(text))
        ]
        write_table(folder, name, rows)
    return folder
