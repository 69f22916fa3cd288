"""Entity resolution: mechanic names to staff, and linked customer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchline.operators.components import connected_components


def name_key(name: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(name, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def resolve_mechanic_names(db) -> DataFrame:
    """Each raw mechanic name on visits with the one employee it can mean, if unique."""
    staff = (db["employees"].where(F.col("name").isNotNull() & F.col("id").isNotNull())
        .groupBy(name_key(F.col("name")).alias("__key"))
        .agg(F.countDistinct("id").alias("matches"), F.min("id").alias("__only")))
    names = (db["service_history"].where(F.col("mechanic_name").isNotNull())
             .groupBy("mechanic_name").agg(F.countDistinct("id").alias("visits")))
    j = names.join(staff, name_key(F.col("mechanic_name")) == F.col("__key"), "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return j.select("mechanic_name",
                    F.when(matches == 1, F.col("__only")).alias("employee_id"),
                    matches.alias("matches"), "visits")


def normalised_phone(phone: Column) -> Column:
    """The phone's digits when there are ten (an eleven-digit number starting with 1 drops it)."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"),
                 F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def contact_links(customers: DataFrame) -> DataFrame:
    """(customer_id, contact) edges: normalised email and phone as tagged values."""
    email = F.lower(F.trim(F.col("email_address")))
    return (customers.select(
        F.col("id").alias("customer_id"),
        F.explode(F.array(
            F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
            F.when(normalised_phone(F.col("phone_number")).isNotNull(),
                   F.concat(F.lit("p:"), normalised_phone(F.col("phone_number")))),
        )).alias("contact"))
        .where(F.col("contact").isNotNull() & F.col("customer_id").isNotNull()).distinct())


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected components of a customer-contact graph as (customer_id, group_id).

    Every contact links its customers to the smallest of them, so no pairs within a contact
    are emitted; the links then join up however long their chains are.
    """
    least = edges.groupBy("contact").agg(F.min("customer_id").alias("b"))
    links = edges.join(least, "contact").select(F.col("customer_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))


def shared_links(links: DataFrame) -> DataFrame:
    """Only the edges of contacts held by two or more customers.

    A contact held by one customer links nobody, so dropping it changes no
    group of two or more; it shrinks the graph to the customers that share
    something before the iterative part starts.
    """
    shared = (links.groupBy("contact").agg(F.count("*").alias("__n"))
              .where(F.col("__n") > 1).select("contact"))
    return links.join(shared, "contact", "left_semi")


def customer_duplicate_groups(db) -> DataFrame:
    """Customers linked, directly or through others, by a shared email or phone."""
    groups = linked_groups(shared_links(contact_links(db["customers"])))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (groups.join(sizes, "group_id").where(F.col("group_size") >= 2)
            .select("customer_id", "group_id", "group_size"))
