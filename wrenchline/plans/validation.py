"""Table-wide data-quality checks.

Every check returns violation rows ``(table_name, row_key, rule, value)``:
``row_key`` is the row's key values as text in key order (nulls kept),
``value`` the offending value as text. Business rules of one table are
evaluated as a single ``when`` chain, so only the first rule a row breaks is
reported, and a null test never breaks a rule unless stated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from wrenchline.functions import patterns as P
from wrenchline.operators.sizing import deal_large, deal_out, fits_task, key_text, spread_nulls
from wrenchline.schema import ALL_TABLES, REFERENCES, TABLES

# Keys of small parents are repeated this often, so that references to a popular one spread over tasks.
COPIES = 64

VIOLATION_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_key", ArrayType(StringType())),
    StructField("rule", StringType()),
    StructField("value", StringType()),
])


def row_key(table: str) -> Column:
    return F.array(*[F.col(k).cast("string") for k in ALL_TABLES[table].key])


def _text(c: Column) -> Column:
    return c.cast("string")


def _violations(df: DataFrame, table: str, rule: Column, value: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
                     rule.cast("string").alias("rule"), value.cast("string").alias("value"))


def flag_first(rows: DataFrame, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """``rows`` with ``broken``: rule and value of the first rule (in order) a row breaks, else null.

    ``rules`` holds (name, broken, value); a null ``broken`` counts as not broken.
    """
    chain = None
    for name, broken, value in rules:
        hit = F.struct(F.lit(name).alias("rule"), _text(value).alias("value"))
        chain = F.when(broken, hit) if chain is None else chain.when(broken, hit)
    return rows.withColumn("broken", chain)


def report(flagged: DataFrame, table: str) -> DataFrame:
    """The violations of rows that ``flag_first`` has marked."""
    return _violations(flagged.where(F.col("broken").isNotNull()), table, F.col("broken.rule"),
                       F.col("broken.value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_sizes(db, tables) -> dict[str, int]:
    """Rows of each table, counted in one job."""
    counts = _union([db[t].agg(F.lit(t).alias("name"), F.count("*").alias("rows")) for t in tables])
    return {r["name"]: r["rows"] for r in counts.collect()}


def not_found(value: Column, pattern: str) -> Column:
    """True when ``pattern`` occurs nowhere in ``value`` (null when value is null)."""
    return ~value.rlike(pattern)


# -- declared keys, uniqueness, references and required groups ------------------------

def check_primary_keys(db, tables: list[str] | None = None) -> DataFrame:
    """Repeated keys (one row per key value, value = row count) and null key parts.

    Tasks count the keys of large tables in even shares: keys pack so well that Spark would
    otherwise merge millions of them into one task.
    """
    out = []
    sizes = table_sizes(db, tables or list(TABLES))
    for t in sizes:
        spec = ALL_TABLES[t]
        df = db[t]
        must = [k for k in spec.key if k not in spec.nullable_key]
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in must])
        out.append(_violations(df.where(has_null), t, F.lit("null_key"), F.lit(None)))
        keys = deal_large(df.where(~has_null).select(*spec.key), sizes[t], *spec.key)
        dup = (keys.groupBy(*spec.key).agg(F.count("*").alias("__n"))
               .where(F.col("__n") > 1))
        out.append(_violations(dup, t, F.lit("duplicate_key"), F.col("__n")))
    return _union(out)


def check_unique_emails(db) -> DataFrame:
    """Customers whose (non-null, exact) email is also held by another customer row."""
    c = db["customers"]
    c = deal_large(c.where(F.col("email_address").isNotNull()).select("id", "email_address"), c.count(), "email_address")
    shared = c.groupBy("email_address").agg(F.count("*").alias("__n")).where("__n > 1").select("email_address")
    hits = c.join(shared.hint("shuffle_hash"), "email_address")
    return _violations(hits, "customers", F.lit("duplicate_email"), F.col("email_address"))


def held_references(db, references) -> DataFrame:
    """(table_name, row_key, parent, key, value): every non-null reference, from one scan of each child table.

    ``key`` is what the parent's columns named in ``parent`` must hold; ``value`` shows a reference of
    several columns and is null where ``key`` does.
    """
    held = []
    for child in dict.fromkeys(r.child for r in references):
        pairs = F.array(*[F.struct(
            F.lit(parent_name(r)).alias("parent"), key_text(dict.fromkeys(r.columns, False)).alias("key"),
            (F.concat_ws("|", *r.columns) if len(r.columns) > 1 else F.lit(None).cast("string")).alias("value"))
            for r in references if r.child == child])
        held.append(db[child].select(F.lit(child).alias("table_name"), row_key(child).alias("row_key"),
                                     F.inline(pairs)).where(F.col("key").isNotNull()))
    return _union(held)


def parent_name(reference) -> str:
    return ".".join((reference.parent, *reference.parent_columns))


def parent_keys(tables, references) -> DataFrame:
    """(parent, key) of every row of ``tables`` that the references can name; each parent is read once."""
    parents = {parent_name(r): r for r in references}
    return _union([tables[r.parent].select(F.lit(name).alias("parent"),
                                           key_text(dict.fromkeys(r.parent_columns, False)).alias("key"))
                   for name, r in parents.items()])


def reference_report(held: DataFrame, rule: str) -> DataFrame:
    """Violations named ``rule`` and the parent table."""
    return held.select("table_name", "row_key", F.concat(
        F.lit(f"{rule}_"), F.substring_index("parent", ".", 1)).alias("rule"), F.coalesce("value", "key").alias("value"))


def check_foreign_keys(db, references=REFERENCES) -> DataFrame:
    """Child rows whose non-null reference names no parent row (exact text).

    All references of all tables meet all parents' keys in one join, so each child table is
    scanned once, however many references it holds. Tasks hold an even share of the parents' keys
    and nothing else: a sort would gather all references to one popular parent.
    """
    sizes = table_sizes(db, {r.parent for r in references})
    small = [parent_name(r) for r in references if fits_task(COPIES * sizes[r.parent])]
    copies = F.when(F.col("parent").isin(small), COPIES).otherwise(1)
    parents = parent_keys(db, references).select(
        "parent", "key", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), F.lit(True).alias("known"))
    held = held_references(db, references).withColumn("copy", F.pmod(F.hash("row_key"), copies))
    on, count = ["parent", "key", "copy"], sum(sizes.values())
    # An anti join would be moved below the dealing.
    met = deal_out(held, count, *on).join(deal_out(parents, count, *on).hint("shuffle_hash"), on, "left")
    return reference_report(met.where(F.col("known").isNull()), "missing")


def check_required_fields(db, strict: bool = False, tables: list[str] | None = None) -> DataFrame:
    """Rows whose required group is entirely null; with ``strict``, each null column."""
    out = []
    for t in tables or list(TABLES):
        group = TABLES[t].required
        if not group:
            continue
        df = db[t]
        if strict:
            for c in group:
                out.append(_violations(df.where(F.col(c).isNull()), t,
                                       F.lit("required_missing"), F.lit(c)))
        else:
            all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in group])
            out.append(_violations(df.where(all_null), t, F.lit("required_missing"),
                                   F.lit(None)))
    return _union(out)


# -- business rules ------------------------------------------------------------------

def center_rules(centers: DataFrame) -> DataFrame:
    tel = F.col("telephone_number")
    return flag_first(centers, [("phone_format", not_found(tel, P.CENTER_PHONE), tel)])


def validate_service_centers(db) -> DataFrame:
    return report(center_rules(db["service_centers"]), "service_centers")


def employee_rules(employees: DataFrame, incumbents: DataFrame | None = None,
                   staff_domain: str = P.DEFAULT_STAFF_DOMAIN) -> DataFrame:
    """Staff rules over ``employees``.

    A manager or receptionist breaks the role rule when another holder of that
    role at the same center has a smaller id, or when ``incumbents``, the staff
    already employed, hold the role there, whatever their ids.
    """
    firsts = []
    for role in ("Manager", "Receptionist"):
        pool = employees.select("service_center_id", "role", "id")
        if incumbents is not None:
            # An empty id is smaller than any other.
            pool = pool.unionByName(incumbents.select("service_center_id", "role", F.lit("").alias("id")))
        firsts.append(
            pool.where(F.col("service_center_id").isNotNull()
                       & F.col("role").contains(role))
            .groupBy("service_center_id").agg(F.min("id").alias(f"__first_{role}")))
    e = employees
    for f in firsts:
        e = e.join(f, "service_center_id", "left")
    email, phone, role = F.col("email_address"), F.col("phone_number"), F.col("role")
    is_mgr = role.contains("Manager")
    is_rcp = role.contains("Receptionist")
    rules = [
        ("id_format", not_found(F.col("id"), P.EMPLOYEE), F.col("id")),
        ("email_format", not_found(email, P.staff_email(staff_domain)), email),
        ("phone_format", not_found(phone, P.PHONE), phone),
        ("second_manager", is_mgr & (F.col("__first_Manager") < F.col("id")), F.col("name")),
        ("second_receptionist", ~F.coalesce(is_mgr, F.lit(False)) & is_rcp
         & (F.col("__first_Receptionist") < F.col("id")), F.col("name")),
        ("negative_pay", ~F.coalesce(is_mgr, F.lit(False)) & ~F.coalesce(is_rcp, F.lit(False))
         & (F.col("compensation") < 0), F.col("compensation")),
    ]
    return flag_first(e, rules)


def validate_employees(db, staff_domain: str = P.DEFAULT_STAFF_DOMAIN) -> DataFrame:
    return report(employee_rules(db["employees"], staff_domain=staff_domain), "employees")


def customer_rules(customers: DataFrame) -> DataFrame:
    email, phone = F.col("email_address"), F.col("phone_number")
    return flag_first(customers, [
        ("id_format", not_found(F.col("id"), P.CUSTOMER), F.col("id")),
        ("email_format", not_found(email, P.EMAIL), email),
        ("phone_format", not_found(phone, P.PHONE), phone),
    ])


def validate_customers(db) -> DataFrame:
    return report(customer_rules(db["customers"]), "customers")


def car_rules(cars: DataFrame) -> DataFrame:
    plate, year, miles = (F.col("license_plate_number"), F.col("manufacture_year"),
                          F.col("last_recorded_mileage"))
    return flag_first(cars, [
        ("plate_format", not_found(plate, P.PLATE), plate),
        ("year_range", ~year.between(1886, 2022), year),
        ("negative_mileage", miles < 0, miles),
    ])


def validate_cars(db) -> DataFrame:
    return report(car_rules(db["cars"]), "cars")


def part_rules(parts: DataFrame) -> DataFrame:
    return flag_first(parts, [
        ("id_format", not_found(F.col("id"), P.PART), F.col("id")),
        ("negative_price", F.col("price") < 0, F.col("price")),
        ("negative_warranty", F.col("warranty") < 0, F.col("warranty")),
    ])


def validate_parts(db) -> DataFrame:
    return report(part_rules(db["parts"]), "parts")


def basic_service_rules(services: DataFrame) -> DataFrame:
    labor = F.col("labor_charge_type")
    return flag_first(services, [
        ("negative_hours", F.col("required_hours") < 0, F.col("required_hours")),
        ("negative_quantity", F.col("quantity") < 0, F.col("quantity")),
        ("labor_type", labor.isNotNull() & ~labor.isin(*P.LABOR_TYPES), labor),
    ])


def step_rules(steps: DataFrame, db) -> DataFrame:
    types = (db["service_types"].select(
        F.col("derived_type").alias("__dt"), F.col("base_type").alias("__bt"),
        F.lit(True).alias("__known")))
    steps = steps.join(types, F.col("service_type") == F.col("__dt"), "left")
    wanted = F.when(F.col("maker").isNotNull(), F.lit("Maintenance")).otherwise(F.lit("Repair"))
    wrong_base = F.col("__known") & ~F.coalesce(F.col("__bt").contains(wanted), F.lit(False))
    return flag_first(steps, [
        ("base_type", wrong_base, F.col("__bt")),
        ("negative_threshold", F.col("mileage_threshold") < 0, F.col("mileage_threshold")),
    ])


def validate_catalogue(db) -> DataFrame:
    """Basic services (hours, quantity, labor type) and steps (base type, threshold)."""
    return report(basic_service_rules(db["basic_services"]), "basic_services").unionByName(
        report(step_rules(db["service_steps"], db), "service_steps"))


def center_stock_rules(stock: DataFrame) -> DataFrame:
    c = F.col
    return flag_first(stock, [
        ("negative_quantity", c("current_quantity") < 0, c("current_quantity")),
        ("negative_threshold", c("minimum_inventory_threshold") < 0,
         c("minimum_inventory_threshold")),
        ("minimum_order", c("minimum_order_quantity") < 1, c("minimum_order_quantity")),
        ("negative_window", c("delivery_window") < 0, c("delivery_window")),
    ])


def validate_center_inventory(db) -> DataFrame:
    return report(center_stock_rules(db["center_inventory"]), "center_inventory")


def staff_names(db) -> DataFrame:
    """Distinct employee names (any role or center), sized for a broadcast."""
    return (db["employees"].where(F.col("name").isNotNull())
                              .select(F.col("name").alias("__staff")).distinct())


def visit_rules(visits: DataFrame, db) -> DataFrame:
    names = staff_names(db)
    v = visits.join(names, F.col("mechanic_name") == F.col("__staff"), "left")
    return flag_first(v, [
        ("id_format", not_found(F.col("id"), P.VISIT), F.col("id")),
        ("unknown_mechanic", F.col("__staff").isNull(), F.col("mechanic_name")),
    ])


def validate_visits(db) -> DataFrame:
    return report(visit_rules(db["service_history"], db), "service_history")


def warranty_rules(warranties: DataFrame, db) -> DataFrame:
    """Warranties whose part has no warranty, whose day had no visit, or whose expiry is off.

    Visit days are reduced to distinct dates (bounded by the calendar) and sent to
    every task, so the large visit table is only aggregated and no warranty is sorted.
    """
    parts = (db["parts"].select(F.col("id").alias("__pid"),
                                                  F.col("warranty").alias("__months")))
    days = (db["service_history"].where(F.col("service_date").isNotNull())
        .select(F.col("service_date").alias("__day")).distinct())
    w = (warranties.join(parts, F.col("part_id") == F.col("__pid"), "left")
         .join(F.broadcast(days), F.col("service_date") == F.col("__day"), "left"))
    ok = (F.col("__months").isNotNull() & F.col("__day").isNotNull()
          & (F.col("expiration_date") == F.add_months(F.col("service_date"), F.col("__months"))))
    return flag_first(w, [
        ("illicit_warranty", ~F.coalesce(ok, F.lit(False)),
         F.date_format(F.col("expiration_date"), "yyyy-MM-dd")),
    ])


def validate_warranties(db) -> DataFrame:
    return report(warranty_rules(db["warranty_history"], db), "warranty_history")


def order_rules(orders: DataFrame, db) -> DataFrame:
    parts = (db["parts"].select(F.col("maker").alias("__pm"),
                                                  F.col("name").alias("__pn"),
                                                  F.lit(True).alias("__part_known")).distinct())
    o = orders.join(parts, (F.col("maker") == F.col("__pm")) & (F.col("part") == F.col("__pn")),
                    "left")
    return flag_first(o, [
        ("id_format", not_found(F.col("id"), P.ORDER), F.col("id")),
        ("unknown_part", F.col("__part_known").isNull(),
         F.concat_ws("|", F.coalesce(F.col("maker"), F.lit("")),
                     F.coalesce(F.col("part"), F.lit("")))),
        ("quantity", F.col("quantity") < 1, F.col("quantity")),
    ])


def validate_orders(db) -> DataFrame:
    return report(order_rules(db["part_orders"], db), "part_orders")


def validate_locations(db) -> DataFrame:
    """Location ids (service centers, and both ends of part orders) must contain S or D
    followed by four digits. Null ids pass.
    """
    centers = report(flag_first(db["service_centers"], [
        ("location_format", not_found(F.col("id"), P.LOCATION), F.col("id"))]), "service_centers")
    orders = []
    for col in ("source_id", "destination_id"):
        orders.append(report(flag_first(db["part_orders"], [
            (f"{col}_format", not_found(F.col(col), P.LOCATION), F.col(col))]), "part_orders"))
    return _union([centers, *orders])


def _unknown(rows: DataFrame, col: str, parent: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: true where ``parent`` has no row with this id."""
    ids, count = parent.select(F.col("id").alias("__id")), parent.count()
    rows = rows.withColumn("__key", spread_nulls(F.col(col), *[F.col(c) for c in rows.columns]))
    if fits_task(count):
        ids = ids.distinct()
    else:
        rows, ids = deal_out(rows, count, "__key"), deal_out(ids, count, "__id").distinct().hint("shuffle_hash")
    return (rows.join(ids, F.col("__key") == F.col("__id"), "left").withColumn(flag, F.col("__id").isNull())
            .drop("__id", "__key"))


def distributor_stock_rules(stock: DataFrame, db) -> DataFrame:
    stock = _unknown(stock, "part_id", db["parts"], "__no_part")
    stock = _unknown(stock, "distributor_id", db["distributors"], "__no_distributor")
    return flag_first(stock, [
        ("negative_window", F.col("delivery_window") < 0, F.col("delivery_window")),
        ("missing_parts", F.col("__no_part"), F.col("part_id")),
        ("missing_distributors", F.col("__no_distributor"), F.col("distributor_id")),
    ])


def validate_distributor_stock(db) -> DataFrame:
    """Distributor stock with a negative delivery window, an unknown part or an unknown distributor."""
    return report(distributor_stock_rules(db["distributor_inventory"], db), "distributor_inventory")


def validate_credentials(db) -> DataFrame:
    """Stored passwords that break the format, are missing, or have no owner; only their length shows."""
    out = []
    for table, id_col, owners, pattern in (
            ("employee_passwords", "employee_id", "employees", P.STAFF_SECRET),
            ("customer_passwords", "customer_id", "customers", P.CUSTOMER_SECRET)):
        secret = F.col("password")
        rows = _unknown(db[table], id_col, db[owners], "__no_owner")
        out.append(report(flag_first(rows, [
            ("password_format", not_found(secret, pattern), F.length(secret)),
            ("required_missing", secret.isNull(), F.lit(None)),
            (f"missing_{owners}", F.col("__no_owner"), F.col(id_col)),
        ]), table))
    return _union(out)


def notification_rules(notices: DataFrame, centers: DataFrame) -> DataFrame:
    """Violations of notices (id, starting_date, order_message, service_center_id).

    An id must hold N and four digits, a notice a date or a message, and its center must exist.
    """
    center = F.col("service_center_id")
    found = flag_first(_unknown(notices, "service_center_id", centers, "__no_center"), [
        ("id_format", not_found(F.col("id"), P.NOTICE), F.col("id")),
        ("required_missing", F.col("starting_date").isNull() & F.col("order_message").isNull(), F.lit(None)),
        ("missing_service_centers", center.isNotNull() & F.col("__no_center"), center),
    ]).where("broken is not null")
    return found.select(F.lit("notifications").alias("table_name"), F.array("id").alias("row_key"), "broken.*")


def business_rules(db) -> DataFrame:
    return _union([
        validate_service_centers(db), validate_employees(db), validate_customers(db),
        validate_cars(db), validate_parts(db), validate_catalogue(db),
        validate_center_inventory(db), validate_visits(db), validate_warranties(db),
        validate_orders(db), validate_locations(db), validate_distributor_stock(db), validate_credentials(db),
    ])


def audit_tables(db) -> DataFrame:
    """Every key, uniqueness, reference, required-field and business-rule violation, once."""
    found = _union([
        check_primary_keys(db, list(ALL_TABLES)), check_unique_emails(db), check_foreign_keys(db),
        check_required_fields(db), business_rules(db),
    ])
    return deal_large(found, sum(table_sizes(db, ALL_TABLES).values()), *found.columns).distinct()
