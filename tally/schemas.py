"""Declared schemas of the ten input tables.

Reading with a declared schema keeps types stable across files and skips
schema inference; a file whose columns do not match fails at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, DT = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(
    ("product_id", L), ("category", S), ("name", S), ("unit_cost", D), ("unit_price", D)
)
CUSTOMERS = _struct(("customer_id", L), ("signup_date", DT), ("acquisition_channel", S))
RETAIL_ORDERS = _struct(("order_id", L), ("customer_id", L), ("order_date", DT))
RETAIL_ORDER_ITEMS = _struct(
    ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", L)
)
EMPLOYEES = _struct(
    ("employee_id", L), ("name", S), ("department", S), ("hire_date", DT), ("termination_date", DT)
)
EMPLOYEE_SALES = _struct(("id", L), ("employee_id", L), ("month", S), ("sales_amount", D))
SHEET_ROWS = _struct(
    ("file_name", S), ("sheet_index", I), ("row_index", I), ("cells", T.ArrayType(S, True))
)
POPULATION_ESTIMATES = _struct(
    ("SUMLEV", S), ("REGION", S), ("NAME", S), ("ESTIMATESBASE2020", L),
    ("POPESTIMATE2020", L), ("POPESTIMATE2021", L), ("POPESTIMATE2022", L),
    ("POPESTIMATE2023", L), ("POPESTIMATE2024", L), ("NPOPCHG_2024", L),
)
FLIGHTS = _struct(
    ("flight_id", L), ("flight_date", DT), ("carrier", S), ("origin", S), ("dest", S),
    ("month", I), ("day_of_week", I), ("sched_dep_hour", I), ("distance_miles", D),
    ("delayed_15min", I), ("dep_delay_minutes", D), ("ingested_at", T.TimestampNTZType()),
)
FLIGHT_CANCELLATIONS = _struct(("flight_id", L), ("cancelled", T.BooleanType()), ("cancellation_reason", S))

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "retail_orders": RETAIL_ORDERS,
    "retail_order_items": RETAIL_ORDER_ITEMS,
    "employees": EMPLOYEES,
    "employee_sales": EMPLOYEE_SALES,
    "sheet_rows": SHEET_ROWS,
    "population_estimates": POPULATION_ESTIMATES,
    "flights": FLIGHTS,
    "flight_cancellations": FLIGHT_CANCELLATIONS,
}
