"""Validated batch changes: appends, profile updates, credential updates and deletes.

Each change takes a DataFrame of changes and the current tables and returns a
``ChangeResult``: the next version of the tables (lazy), a report, and
whether the batch was accepted. By default one bad row rejects the whole
batch, as a failing statement would; ``mode="quarantine"`` accepts the good
rows and reports the rest. Deciding acceptance is the only action a change
runs; writing the new version is left to ``write_new_version`` so the table
being read is never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchline.functions import patterns as P
from wrenchline.operators.sizing import key_text, spread_nulls
from wrenchline.plans import validation as V
from wrenchline.schema import EXTRA_RESTRICTS, REFERENCES, TABLES
from wrenchline.session import stored
from wrenchline.sources.tables import Tables

REJECT, QUARANTINE = "reject", "quarantine"


@dataclass
class ChangeResult:
    tables: Tables
    report: DataFrame
    accepted: bool
    changed: tuple[str, ...] = ()
    # Batch rows that break a rule, with the rule; never a secret.
    rejected: DataFrame | None = None


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    chain = None
    for name, broken in rules:
        chain = (F.when(broken, F.lit(name)) if chain is None
                 else chain.when(broken, F.lit(name)))
    return chain


def _flag(df: DataFrame, keys: list[str], other: DataFrame, other_keys: list[str],
          flag: str, nullable: tuple[str, ...] = ()) -> DataFrame:
    """Add boolean ``flag``: a row of ``other`` has these key values (exact text).

    Null matches nothing, but for the keys in ``nullable``, where it equals null.
    """
    loose = [k in nullable for k in keys]
    o = other.select(key_text(dict(zip(other_keys, loose))).alias("__other")).distinct().withColumn(flag, F.lit(True))
    mine = spread_nulls(key_text(dict(zip(keys, loose))), *[F.col(c) for c in df.columns])
    return (df.join(o, mine == F.col("__other"), "left").drop("__other")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _repeated(batch: DataFrame, key: list[str]) -> DataFrame:
    """Key values that several rows of the batch hold."""
    return batch.groupBy(*key).agg(F.count("*").alias("__n")).where("__n > 1").select(*key)


def _batch_key_flags(batch: DataFrame, table: DataFrame, key: list[str],
                     nullable: tuple[str, ...] = ()) -> DataFrame:
    """Flags ``__in_table`` (key already stored) and ``__twice`` (key repeated in the batch)."""
    flagged = _flag(batch, key, _repeated(batch, key), key, "__twice", nullable)
    return _flag(flagged, key, table, key, "__in_table", nullable)


def _append(db: Tables, table: str, checked: DataFrame, mode: str) -> ChangeResult:
    """Append the accepted rows of ``checked``, whose ``rule`` names what a row breaks."""
    checked, cols = stored(checked, "checked_rows"), list(TABLES[table].columns)
    clean = checked.where(F.col("rule").isNotNull()).limit(1).count() == 0
    accepted = F.col("rule").isNull() if mode == QUARANTINE else F.lit(clean)
    report = checked.select(*TABLES[table].key, "rule", accepted.alias("accepted"))
    some = clean or mode == QUARANTINE
    good = checked.where(accepted).select(*cols)
    tables = db.with_table(table, db[table].unionByName(good)) if some else db
    return ChangeResult(tables, report, some, (table,),
                        checked.where(F.col("rule").isNotNull()).select(*cols, "rule"))


def _reference_rules(batch: DataFrame, db: Tables, table: str) -> tuple[DataFrame, list]:
    """Flags and rules for every reference the table holds (non-null, no parent)."""
    rules = []
    for i, ref in enumerate([r for r in REFERENCES if r.child == table]):
        batch = _flag(batch, list(ref.columns), db[ref.parent], list(ref.parent_columns), f"__ref{i}")
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.columns])
        rules.append((f"missing_{ref.parent}", known & ~F.col(f"__ref{i}")))
    return batch, rules


VISIT_PARENTS = [("mechanic_name", "employees", "name"), ("license_plate_number", "cars", "license_plate_number"),
                 ("customer_id", "customers", "id"), ("service_center_id", "service_centers", "id"),
                 ("service_type", "service_types", "derived_type")]


def _mark(batch: DataFrame, column: str, found: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` holds one of the distinct values ``found``, which are few as a rule.

    They are stored first. So Spark knows their size and, if they are few, need not shuffle the batch.
    """
    few = stored(found.select(F.col(column).alias("__value")), "marked_values")
    key = spread_nulls(F.col(column), *[F.col(c) for c in batch.columns])
    return (batch.join(few, key == F.col("__value"), "left")
            .withColumn(flag, F.col("__value").isNotNull()).drop("__value"))


def schedule_services(db: Tables, visits: DataFrame, mode: str = REJECT) -> ChangeResult:
    """Append new visits after id, mechanic, required-field, key and reference checks.

    Report: one row per batch row (id, rule, accepted). Cars, stock and
    warranties are not touched.
    """
    visits = visits.select(*TABLES["service_history"].columns)
    ids = visits.select("id", F.lit(1).alias("offered"), F.lit(0).alias("stored")).unionByName(
        db["service_history"].select("id", F.lit(0).alias("offered"), F.lit(1).alias("stored")))
    taken = (ids.dropna(subset="id").groupBy("id").agg(F.sum("offered").alias("offered"), F.max("stored").alias("stored"))
             .where("offered > 1 or offered = 1 and stored = 1"))
    b = _mark(visits, "id", taken, "__taken")
    for column, table, key in VISIT_PARENTS:
        known = db[table].select(F.col(key).alias(column))
        unknown = visits.select(column).dropna().distinct().join(known, column, "left_anti")
        b = _mark(b, column, unknown, f"__no_{table}")
    rule = _first_rule([
        ("id_format", ~F.col("id").rlike(P.VISIT)),
        ("unknown_mechanic", F.col("mechanic_name").isNull() | F.col("__no_employees")),
        ("required_missing", F.col("service_date").isNull() & F.col("starting_time").isNull()
         & F.col("mechanic_name").isNull()),
        ("null_key", F.col("id").isNull()),
        ("duplicate_key", F.col("__taken")),
        *[(f"missing_{table}", F.col(f"__no_{table}")) for _, table, _ in VISIT_PARENTS[1:]],
    ])
    return _append(db, "service_history", b.withColumn("rule", rule), mode)


def place_orders(db: Tables, orders: DataFrame, mode: str = REJECT) -> ChangeResult:
    """Append part orders after id, part, quantity, required, key and location checks."""
    b = orders.select(*TABLES["part_orders"].columns)
    b = _batch_key_flags(b, db["part_orders"], ["id"])
    b = _flag(b, ["maker", "part"], db["parts"], ["maker", "name"], "__part_known")
    b = _flag(b, ["destination_id"], db["service_centers"], ["id"], "__dest_known")
    b = _flag(b, ["source_id"], db["service_centers"], ["id"], "__src_center")
    rule = _first_rule([
        ("id_format", ~F.col("id").rlike(P.ORDER)),
        ("unknown_part", ~F.col("__part_known")),
        ("quantity", F.col("quantity") < 1),
        ("required_missing", F.col("order_placement_date").isNull()
         & F.col("expected_delivery_date").isNull() & F.col("part").isNull()
         & F.col("quantity").isNull()),
        ("null_key", F.col("id").isNull()),
        ("duplicate_key", F.col("__in_table") | F.col("__twice")),
        ("missing_service_centers", F.col("destination_id").isNotNull() & ~F.col("__dest_known")),
        ("unknown_source", F.col("source_id").isNotNull() & ~F.col("__src_center")
         & ~F.col("source_id").rlike(P.DISTRIBUTOR)),
    ])
    return _append(db, "part_orders", b.withColumn("rule", rule), mode)


PROFILE_FIELDS = ("name", "address", "email_address", "phone_number")


def _apply_profiles(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Set the four profile fields of rows whose id has a change (nulls included)."""
    ch = changes.select(F.col("id").alias("__cid"),
                        *[F.col(c).alias(f"__new_{c}") for c in PROFILE_FIELDS])
    j = table.join(ch, F.col("id") == F.col("__cid"), "left")
    matched = F.col("__cid").isNotNull()
    return j.select(*[F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                      if c in PROFILE_FIELDS else F.col(c) for c in table.columns])


def _profile_update(db: Tables, table: str, changes: DataFrame, email_pattern: str,
                    unique_email: bool) -> ChangeResult:
    ch = changes.select("id", *PROFILE_FIELDS)
    twice = ch.groupBy("id").agg(F.count("*").alias("__n")).where("__n > 1")
    problems = [V._violations(twice, table, F.lit("duplicate_change"), F.col("id"))]
    email, phone = F.col("email_address"), F.col("phone_number")
    problems.append(V.report(V.flag_first(ch, [
        ("email_format", V.not_found(email, email_pattern), email),
        ("phone_format", V.not_found(phone, P.PHONE), phone),
    ]), table))
    new_table = _apply_profiles(db[table], ch)
    if unique_email:
        changed_ids = ch.select(F.col("id").alias("__changed")).distinct()
        shared = (new_table.where(email.isNotNull()).groupBy("email_address")
                  .agg(F.count("*").alias("__n")).where("__n > 1").select("email_address"))
        clash = (new_table.join(shared, "email_address", "left_semi")
                 .join(changed_ids, F.col("id") == F.col("__changed"), "left_semi"))
        problems.append(V._violations(clash, table, F.lit("duplicate_email"), email))
    violations = stored(reduce(lambda a, b: a.unionByName(b), problems), "violations")
    ok = violations.limit(1).count() == 0
    new_db = db.with_table(table, new_table) if ok else db
    return ChangeResult(new_db, violations, ok, (table,), violations)


def update_customer_profiles(db: Tables, changes: DataFrame) -> ChangeResult:
    """Set name, address, email and phone of customers by id; emails stay unique.

    Uniqueness is checked for the changed customers: a changed email may not
    equal any other customer's email (exact text).
    """
    return _profile_update(db, "customers", changes, P.EMAIL, unique_email=True)


def update_employee_profiles(db: Tables, changes: DataFrame,
                             staff_domain: str = P.DEFAULT_STAFF_DOMAIN) -> ChangeResult:
    """Set name, address, email and phone of staff by id. Visits are not touched."""
    return _profile_update(db, "employees", changes, P.staff_email(staff_domain),
                           unique_email=False)


def mask_secret(secret: Column) -> Column:
    """A secret shown only by its length, never its characters."""
    return F.when(secret.isNotNull(), F.concat(F.lit("<"), F.length(secret).cast("string"),
                                               F.lit(" characters>")))


def update_passwords(credentials: DataFrame, changes: DataFrame, kind: str,
                     id_col: str = "id") -> tuple[DataFrame, DataFrame, bool]:
    """Replace credentials by id after checking allowed characters and length.

    ``credentials`` and ``changes`` hold (``id_col``, password). ``kind`` is
    "employee" or "customer" (customers may also use '$'). Violations carry
    the id and the masked value only. Returns (new credentials, violations,
    accepted); an unknown id changes nothing.
    """
    pattern = P.STAFF_SECRET if kind == "employee" else P.CUSTOMER_SECRET
    table = f"{kind}_passwords"
    ch = changes.select(F.col(id_col).alias("__cid"), F.col("password").alias("__new"))
    twice = ch.groupBy("__cid").agg(F.count("*").alias("__n")).where("__n > 1")
    bad = ch.where(~F.coalesce(F.col("__new").rlike(pattern), F.lit(False)))
    violations = stored(
        twice.select(F.lit(table).alias("table_name"), F.array(F.col("__cid")).alias("row_key"),
                     F.lit("duplicate_change").alias("rule"), F.lit(None).cast("string")
                     .alias("value"))
        .unionByName(bad.select(F.lit(table).alias("table_name"),
                                F.array(F.col("__cid")).alias("row_key"),
                                F.lit("secret_format").alias("rule"),
                                mask_secret(F.col("__new")).alias("value"))), "violations")
    ok = violations.limit(1).count() == 0
    if not ok:
        return credentials, violations, False
    j = credentials.join(ch, F.col(id_col) == F.col("__cid"), "left")
    new = j.select(*[F.when(F.col("__cid").isNotNull(), F.col("__new")).otherwise(F.col(c))
                     .alias(c) if c == "password" else F.col(c) for c in credentials.columns])
    return new, violations, True


def replace_customer_passwords(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace stored passwords by customer id; each change stands or falls alone.

    Both frames hold (customer_id, password). A change without a valid password,
    or one of several for an id, is rejected; one for an id without a stored
    password changes nothing. Returns (new table, report, rejected ids with their
    rule); the report has one row per stored row and shows only lengths.
    """
    ch = _flag(changes, ["customer_id"], _repeated(changes, ["customer_id"]), ["customer_id"], "__twice")
    valid = F.coalesce(F.col("password").rlike(P.CUSTOMER_SECRET), F.lit(False))
    ch = ch.withColumn("rule", _first_rule([("password_format", ~valid), ("duplicate_change", F.col("__twice"))]))
    good = ch.where(F.col("rule").isNull()).select("customer_id", F.col("password").alias("__new"))
    joined = stored.join(good, "customer_id", "left")
    new = joined.select("customer_id", F.coalesce("__new", "password").alias("password"))
    report = joined.select("customer_id", F.col("__new").isNotNull().alias("replaced"),
                           F.length(F.coalesce("__new", "password")).alias("password_length"))
    return new, report, ch.where(F.col("rule").isNotNull()).select("customer_id", "rule")


def _business_rules(db: Tables, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` marked with the first business rule of their table that they break."""
    marked = {
        "service_centers": lambda: V.center_rules(rows),
        "employees": lambda: V.employee_rules(rows, db["employees"]),
        "customers": lambda: V.customer_rules(rows),
        "cars": lambda: V.car_rules(rows),
        "parts": lambda: V.part_rules(rows),
        "basic_services": lambda: V.basic_service_rules(rows),
        "service_steps": lambda: V.step_rules(rows, db),
        "center_inventory": lambda: V.center_stock_rules(rows),
        "service_history": lambda: V.visit_rules(rows, db),
        "warranty_history": lambda: V.warranty_rules(rows, db),
        "part_orders": lambda: V.order_rules(rows, db),
    }
    found = marked[table]() if table in marked else rows.withColumn("broken", F.expr("named_struct('rule', string(null))"))
    return found.select(*rows.columns, F.col("broken.rule").alias("__business"))


def append_validated(db: Tables, table: str, rows: DataFrame, mode: str = REJECT) -> ChangeResult:
    """Checked append to any table: business rules, required group, key, unique emails, references.

    Report: one row per batch row with the table's key, the first rule it
    breaks, in that order, and whether it is accepted.
    """
    spec = TABLES[table]
    key = list(spec.key)
    b = _business_rules(db, table, rows.select(*spec.columns))
    b = _batch_key_flags(b, db[table], key, spec.nullable_key)
    must = [k for k in key if k not in spec.nullable_key]
    rules = []
    if spec.required:
        rules.append(("required_missing",
                      reduce(lambda x, y: x & y, [F.col(c).isNull() for c in spec.required])))
    rules.append(("null_key", reduce(lambda x, y: x | y, [F.col(k).isNull() for k in must])))
    rules.append(("duplicate_key", F.col("__in_table") | F.col("__twice")))
    if table == "customers":
        b, taken = _taken_emails(b, db)
        rules.append(("duplicate_email", taken))
    b, ref_rules = _reference_rules(b, db, table)
    rule = F.coalesce(F.col("__business"), _first_rule(rules + ref_rules))
    return _append(db, table, b.withColumn("rule", rule), mode)


def _taken_emails(batch: DataFrame, db: Tables) -> tuple[DataFrame, Column]:
    """The batch with flags, and whether a stored customer or another batch row has a row's email."""
    email = ["email_address"]
    b = _flag(batch, email, _repeated(batch, email), email, "__email_twice")
    b = _flag(b, email, db["customers"], email, "__email_stored")
    return b, F.col("__email_twice") | F.col("__email_stored")


def register_customers(db: Tables, newcomers: DataFrame, mode: str = QUARANTINE) -> ChangeResult:
    """Append customers with their passwords; ``newcomers`` has the customer columns and ``password``.

    Ids must be new among customers and stored passwords, emails unique, and
    every customer needs a valid password. Neither the report nor the rejected
    rows show one.
    """
    spec = TABLES["customers"]
    b = V.customer_rules(newcomers.select(*spec.columns, "password"))
    b = _batch_key_flags(b, db["customers"], ["id"])
    b = _flag(b, ["id"], db["customer_passwords"], ["customer_id"], "__has_password")
    b, taken = _taken_emails(b, db)
    b = _flag(b, ["service_center_id"], db["service_centers"], ["id"], "__center_known")
    rule = F.coalesce(F.col("broken.rule"), _first_rule([
        ("required_missing", reduce(lambda x, y: x & y, [F.col(c).isNull() for c in PROFILE_FIELDS])),
        ("null_id", F.col("id").isNull()),
        ("duplicate_id", F.col("__in_table") | F.col("__twice") | F.col("__has_password")),
        ("duplicate_email", taken),
        ("missing_service_centers", F.col("service_center_id").isNotNull() & ~F.col("__center_known")),
        ("password_format", ~F.coalesce(F.col("password").rlike(P.CUSTOMER_SECRET), F.lit(False))),
    ]))
    checked = stored(b.withColumn("rule", rule), "checked_rows")
    result = _append(db, "customers", checked, mode)
    if result.accepted:
        secrets = checked.where(F.col("rule").isNull()).select(F.col("id").alias("customer_id"), "password")
        result.tables = result.tables.with_table(
            "customer_passwords", db["customer_passwords"].unionByName(secrets))
    result.changed = ("customers", "customer_passwords")
    return result


# -- deletes -------------------------------------------------------------------------

CASCADES = tuple(r for r in REFERENCES if r.on_delete == "cascade")
RESTRICTS = tuple(r for r in REFERENCES if r.on_delete == "restrict") + EXTRA_RESTRICTS


def removed_rows(db: Tables, table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Rows the delete would remove, per table: the named rows and their cascade closure."""
    spec = TABLES[table]
    parts = {k: k in spec.nullable_key for k in spec.key}
    named = keys.select(key_text(parts).alias("__named")).distinct()
    removed = {table: db[table].join(named, key_text(parts) == F.col("__named"), "left_semi")}
    frontier = [table]
    while frontier:
        nxt = []
        for parent in frontier:
            for ref in CASCADES:
                if ref.parent != parent:
                    continue
                gone = removed[parent].select(
                    *[F.col(p).alias(f"__g{i}") for i, p in enumerate(ref.parent_columns)]
                ).distinct()
                cond = [F.col(c) == F.col(f"__g{i}") for i, c in enumerate(ref.columns)]
                hit = db[ref.child].join(gone, cond, "left_semi")
                removed[ref.child] = (removed[ref.child].unionByName(hit).distinct()
                                      if ref.child in removed else hit)
                nxt.append(ref.child)
        frontier = nxt
    return removed


def delete_blockers(db: Tables, table: str, keys: DataFrame) -> DataFrame:
    """Rows whose restricting reference names a row the delete would remove.

    Rows that would go themselves block nothing. Each table that holds such references is scanned once.
    """
    removed = removed_rows(db, table, keys)
    rules = [r for r in RESTRICTS if r.parent in removed]
    if not rules:
        return db.spark.createDataFrame([], V.VIOLATION_SCHEMA)
    gone = reduce(lambda a, b: a.unionByName(b), [
        rows.select(F.lit(t).alias("table_name"), V.row_key(t).alias("row_key")) for t, rows in removed.items()])
    blocking = V.held_references(db, rules).join(V.parent_keys(removed, rules), ["parent", "key"], "left_semi")
    return V.reference_report(blocking.join(gone, ["table_name", "row_key"], "left_anti"), "blocks")


def delete_with_cascade(db: Tables, table: str, keys: DataFrame) -> ChangeResult:
    """Remove named rows and their cascade dependants unless a restricting row blocks it.

    Report: (table_name, row_key) of every removed row; empty when blocked.
    """
    blocked = delete_blockers(db, table, keys).limit(1).count() > 0
    removed = removed_rows(db, table, keys)
    if blocked:
        empty = db.spark.createDataFrame([], "table_name string, row_key array<string>")
        return ChangeResult(db, empty, False, ())
    report = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(t).alias("table_name"), V.row_key(t).alias("row_key"))
        for t, df in removed.items()])
    new_db = db
    for t, df in removed.items():
        new_db = new_db.with_table(t, _without_rows(db[t], df))
    return ChangeResult(new_db, report, True, tuple(removed))


def _without_rows(df: DataFrame, remove: DataFrame) -> DataFrame:
    """Rows of ``df`` equal (null-safe, every column) to no row of ``remove``; copies kept."""
    cols = df.columns
    r = remove.select(*[F.col(c).alias(f"__d{i}") for i, c in enumerate(cols)]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"__d{i}")) for i, c in enumerate(cols)]
    return df.join(r, cond, "left_anti")


def add_employees(db: Tables, employees: DataFrame, passwords: DataFrame,
                  mode: str = REJECT) -> ChangeResult:
    """Append staff, then their credentials.

    Staff go through ``append_validated`` (id, email and phone formats, one
    manager and one receptionist per center, non-negative pay, required
    fields, key and center reference). A credential must name an employee of
    the new staff table and use the allowed characters and length; secrets are
    never reported. The report has one row per staff row and per credential.
    """
    staff = append_validated(db, "employees", employees, mode)
    known = staff.tables["employees"].select(F.col("id").alias("__eid")).distinct()
    pw = passwords.select("employee_id", "password")
    pw = _batch_key_flags(pw, db["employee_passwords"], ["employee_id"])
    pw = _flag(pw, ["employee_id"], known, ["__eid"], "__employed")
    rule = _first_rule([
        ("secret_format", ~F.coalesce(F.col("password").rlike(P.STAFF_SECRET), F.lit(False))),
        ("null_key", F.col("employee_id").isNull()),
        ("duplicate_key", F.col("__in_table") | F.col("__twice")),
        ("missing_employees", ~F.col("__employed")),
    ])
    checked = stored(pw.withColumn("rule", rule), "checked_rows")
    pw_clean = checked.where(F.col("rule").isNotNull()).limit(1).count() == 0
    ok = (staff.accepted and pw_clean) if mode == REJECT else True
    pw_accepted = F.col("rule").isNull() if mode == QUARANTINE else F.lit(ok)
    staff_report = staff.report.select(
        F.lit("employees").alias("table_name"), F.col("id").alias("key"), "rule",
        (F.col("accepted") & F.lit(ok or mode == QUARANTINE)).alias("accepted"))
    pw_report = checked.select(F.lit("employee_passwords").alias("table_name"),
                               F.col("employee_id").alias("key"), "rule",
                               pw_accepted.alias("accepted"))
    report = staff_report.unionByName(pw_report)
    if not ok and mode == REJECT:
        return ChangeResult(db, report, False, ("employees", "employee_passwords"), staff.rejected)
    creds = checked.where(pw_accepted).select("employee_id", "password")
    new_creds = db["employee_passwords"].unionByName(creds)
    return ChangeResult(staff.tables.with_table("employee_passwords", new_creds), report, True,
                        ("employees", "employee_passwords"), staff.rejected)
