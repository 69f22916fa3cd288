"""Declared schemas, keys, required groups and references of the service-center tables.

One registry drives reading, validation, snapshotting and deletes, so a table's
shape is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, F = StringType(), IntegerType(), DateType(), FloatType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    # Key columns allowed to be null (they compare equal when both null).
    nullable_key: tuple[str, ...] = ()
    # Required group: a row fails only when every column in it is null.
    required: tuple[str, ...] = ()
    # Columns that arrive as a feed and may legitimately repeat.
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(f.name for f in self.schema.fields))


TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "service_centers",
            _struct(("id", S), ("name", S), ("address", S), ("telephone_number", S)),
            key=("id",),
            required=("name", "address", "telephone_number"),
        ),
        TableSpec(
            "employees",
            _struct(
                ("id", S), ("name", S), ("address", S), ("email_address", S),
                ("phone_number", S), ("service_center_id", S), ("role", S),
                ("starting_date", D), ("compensation", I), ("payroll_frequency", S),
            ),
            key=("id",),
            required=("name", "address", "email_address", "phone_number",
                      "starting_date", "compensation"),
        ),
        TableSpec(
            "parts",
            _struct(("id", S), ("name", S), ("maker", S), ("price", I), ("warranty", I)),
            key=("id",),
            required=("name", "price"),
        ),
        TableSpec(
            "service_types",
            _struct(("derived_type", S), ("base_type", S)),
            key=("derived_type",),
            required=("base_type",),
        ),
        TableSpec(
            "basic_services",
            _struct(
                ("name", S), ("maker", S), ("model", S), ("labor_charge_type", S),
                ("required_hours", F), ("part_id", S), ("quantity", I),
            ),
            key=("name", "maker", "model"),
            required=("required_hours", "quantity"),
        ),
        TableSpec(
            "service_steps",
            _struct(
                ("service_type", S), ("maker", S), ("model", S),
                ("basic_service", S), ("mileage_threshold", I),
            ),
            key=("service_type", "maker", "model", "basic_service"),
            nullable_key=("maker", "model"),
        ),
        TableSpec(
            "center_inventory",
            _struct(
                ("maker", S), ("part_id", S), ("service_center_id", S),
                ("delivery_window", I), ("current_quantity", I),
                ("minimum_inventory_threshold", I), ("minimum_order_quantity", I),
            ),
            key=("maker", "part_id", "service_center_id"),
            required=("delivery_window", "current_quantity",
                      "minimum_inventory_threshold", "minimum_order_quantity"),
        ),
        TableSpec(
            "customers",
            _struct(
                ("id", S), ("name", S), ("address", S), ("email_address", S),
                ("phone_number", S), ("service_center_id", S),
            ),
            key=("id",),
            required=("name", "address", "email_address", "phone_number"),
        ),
        TableSpec(
            "cars",
            _struct(
                ("license_plate_number", S), ("maker", S), ("model", S),
                ("manufacture_year", I), ("customer_id", S), ("purchase_date", D),
                ("last_recorded_mileage", I), ("latest_service_type", S),
                ("latest_service_date", D),
            ),
            key=("license_plate_number",),
            required=("manufacture_year", "purchase_date"),
        ),
        TableSpec(
            "service_history",
            _struct(
                ("id", S), ("license_plate_number", S), ("service_type", S),
                ("service_date", D), ("customer_id", S), ("service_center_id", S),
                ("starting_time", I), ("mechanic_name", S),
                ("recorded_at", TimestampNTZType()),
            ),
            key=("id",),
            required=("service_date", "starting_time", "mechanic_name"),
        ),
        TableSpec(
            "warranty_history",
            _struct(
                ("license_plate_number", S), ("part_id", S),
                ("service_date", D), ("expiration_date", D),
            ),
            key=("license_plate_number", "part_id", "service_date"),
            required=("service_date", "expiration_date"),
        ),
        TableSpec(
            "part_orders",
            _struct(
                ("id", S), ("order_placement_date", D), ("expected_delivery_date", D),
                ("actual_delivery_date", D), ("maker", S), ("part", S), ("quantity", I),
                ("source_id", S), ("destination_id", S), ("order_status", S),
            ),
            key=("id",),
            required=("order_placement_date", "expected_delivery_date", "part", "quantity"),
        ),
    ]
}


# Tables beside the audited and snapshotted twelve: distributors, their stock, and credentials.
SIDE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec("distributors", _struct(("id", S), ("name", S)), key=("id",)),
        TableSpec("distributor_inventory",
                  _struct(("maker", S), ("part_id", S), ("distributor_id", S), ("delivery_window", I)),
                  key=("maker", "part_id", "distributor_id")),
        TableSpec("employee_passwords", _struct(("employee_id", S), ("password", S)), key=("employee_id",)),
        TableSpec("customer_passwords", _struct(("customer_id", S), ("password", S)), key=("customer_id",)),
    ]
}
ALL_TABLES = TABLES | SIDE_TABLES


@dataclass(frozen=True)
class Reference:
    """A child column (or columns) that must name an existing parent row."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    # "cascade": deleting the parent removes the child; "restrict": the child blocks it;
    # "check": only checked, never followed on delete.
    on_delete: str = "check"


# Every reference the tables carry, child column -> parent key (exact text).
REFERENCES: tuple[Reference, ...] = (
    Reference("employees", ("service_center_id",), "service_centers", ("id",), "restrict"),
    Reference("customers", ("service_center_id",), "service_centers", ("id",), "restrict"),
    Reference("center_inventory", ("service_center_id",), "service_centers", ("id",), "cascade"),
    Reference("service_history", ("service_center_id",), "service_centers", ("id",), "restrict"),
    Reference("part_orders", ("destination_id",), "service_centers", ("id",), "restrict"),
    Reference("cars", ("customer_id",), "customers", ("id",), "restrict"),
    Reference("service_history", ("customer_id",), "customers", ("id",), "restrict"),
    Reference("cars", ("latest_service_type",), "service_types", ("derived_type",), "restrict"),
    Reference("service_history", ("service_type",), "service_types", ("derived_type",), "restrict"),
    Reference("service_steps", ("service_type",), "service_types", ("derived_type",), "cascade"),
    Reference("basic_services", ("part_id",), "parts", ("id",), "restrict"),
    Reference("center_inventory", ("part_id",), "parts", ("id",), "cascade"),
    Reference("warranty_history", ("part_id",), "parts", ("id",), "cascade"),
    Reference("service_history", ("license_plate_number",), "cars", ("license_plate_number",), "restrict"),
    Reference("warranty_history", ("license_plate_number",), "cars", ("license_plate_number",), "cascade"),
    Reference("service_steps", ("basic_service", "maker", "model"), "basic_services",
              ("name", "maker", "model"), "check"),
)

# Orders may also ship from a center; deleting that center is then blocked.
# A source that is not a center names a distributor, which has no table here.
EXTRA_RESTRICTS: tuple[Reference, ...] = (
    Reference("part_orders", ("source_id",), "service_centers", ("id",), "restrict"),
)
