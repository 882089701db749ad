"""Customer records that belong together through shared SSNs or card numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components


def card_links(customer_feed: DataFrame) -> DataFrame:
    """Edges linking each SSN on a card to the smallest SSN on that card.

    A star per card keeps the edge count linear in the rows, even for a card carried by very
    many people; linking all pairs would be quadratic.
    """
    holders = customer_feed.select("credit_card_no", "ssn").filter(F.col("ssn").isNotNull()).distinct()
    hub = holders.groupBy("credit_card_no").agg(F.min("ssn").alias("hub"))
    return (
        holders.join(hub, "credit_card_no")
        .filter(F.col("ssn") != F.col("hub"))
        .select(F.col("ssn").alias("u"), F.col("hub").alias("v"))
    )


def shared_identity_groups(customer_feed: DataFrame) -> DataFrame:
    """Per SSN: the smallest SSN of its connected group and the group's size."""
    nodes = customer_feed.select(F.col("ssn").alias("node")).filter(F.col("node").isNotNull())
    labels = connected_components(nodes, card_links(customer_feed))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("ssn"), F.col("component").alias("group_id"), "group_size"
    )


#: Records with one contact that are compared with each other directly.
FEW_SHARING = 50


def _pieces(name: Column, length: Column, shifts: range) -> Column:
    """The thirds of a name of ``length`` characters, as they stand in ``name`` up to some characters aside."""
    found = []
    for third in range(3):
        start, end = F.floor(length * third / 3), F.floor(length * (third + 1) / 3)
        for shift in shifts:
            piece = F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
            found.append(F.concat_ws(":", length.cast("string"), F.lit(str(third)), piece))
    return F.array(*found)


def likely_duplicates(customers: DataFrame, few: int = FEW_SHARING) -> DataFrame:
    """Pairs of customers with a phone or an email in common whose full names differ by at most two edits.

    Names and emails compare without case and outer spaces; missing and empty contacts are never the same.
    Returns ``ssn_a, ssn_b, name_distance, same_phone, same_email``, each pair once, smaller number first.

    Where more than ``few`` customers share a contact, not all of them are compared. Two edits leave one third
    of a name as it is, at most two characters aside, so only customers who share such a piece meet.
    """
    part = [F.coalesce(F.lower(F.trim(c)), F.lit("")) for c in ("first_name", "last_name")]
    phone, email = F.trim(F.col("cust_phone").cast("string")), F.lower(F.trim("cust_email"))
    contacts = F.array(*[F.struct(F.lit(kind).alias("kind"), c.alias("contact")) for kind, c in (("phone", phone), ("email", email))])
    held = customers.select("ssn", F.concat_ws(" ", *part).alias("name"), F.inline(contacts)).where("contact != ''")
    shared = held.groupBy("kind", "contact").agg(F.count("*").alias("n")).where("n > 1")
    held = held.join(shared, ["kind", "contact"])

    def keyed(side: str, lengths: range, shifts: range) -> DataFrame:
        size = F.length("name")
        pieces = F.array_distinct(F.flatten(F.array(*[_pieces(F.col("name"), size + more, shifts) for more in lengths])))
        key = F.explode(F.when(F.col("n") <= few, F.array(F.lit(""))).otherwise(pieces)).alias("key")
        return held.select("kind", "contact", key, F.col("ssn").alias(f"ssn_{side}"), F.col("name").alias(f"name_{side}"))

    whole, probing = keyed("a", range(1), range(1)), keyed("b", range(-2, 3), range(-2, 3))
    distance = F.levenshtein("name_a", "name_b", 2)
    met = whole.join(probing, ["kind", "contact", "key"]).where(F.col("ssn_a") != F.col("ssn_b")).withColumn("distance", distance)
    return (
        met.where("distance >= 0")
        .groupBy(F.least("ssn_a", "ssn_b").alias("ssn_a"), F.greatest("ssn_a", "ssn_b").alias("ssn_b"))
        .agg(
            F.min("distance").alias("name_distance"),
            F.bool_or(F.col("kind") == "phone").alias("same_phone"),
            F.bool_or(F.col("kind") == "email").alias("same_email"),
        )
    )
