"""Find accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.sources.sinks import work_folder

#: Stands for all customers without an account of their own.
WALK_IN = 100


def link_customers(rows: DataFrame, walk_in: int = WALK_IN) -> DataFrame:
    """The person of every customer in cleaned ``rows``: (customer_id, person_id).

    Customers are one person if they share an email of valid form, or name and
    address but for case, directly or through others. ``person_id`` is the
    smallest of their ids. NULLs are equal to nothing, and the walk-in account
    is linked to nobody. Rows without a customer_id are left out.

    ``rows`` is read twice and should be a stored table.
    """
    email = C.valid_email("email", strict=True)
    home = [F.lower("customer_name"), F.lower("customer_address")]
    signs = F.array(F.when(email.isNotNull(), F.array(email)), F.when(home[0].isNotNull() & home[1].isNotNull(), F.array(*home)))
    signs = rows.where(F.col("customer_id") != walk_in).select("customer_id", F.explode(F.array_compact(signs)).alias("sign")).distinct()
    # one link to the first of those that share a sign, in place of one for each pair
    first = signs.groupBy("sign").agg(F.min("customer_id").alias("first"))
    links = signs.join(first, "sign").select("customer_id", "first")
    person = smallest_connected(links).toDF("customer_id", "person_id")
    customers = rows.where("customer_id IS NOT NULL").select("customer_id").distinct()
    return customers.join(person, "customer_id", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, from two columns of linked nodes: (a, b), without nodes that are the smallest.

    Every round links all neighbours of a node to the smallest of them, first
    those larger than the node, then those smaller, until nothing changes. Long
    chains take few rounds, as their length about halves each time. A round
    is two aggregations and two joins, stored so that the next one starts from
    files; a node with very many links is a skewed key, which adaptive
    execution splits.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        path = work_folder(spark, "customer-links")
        edges.distinct().write.parquet(path)
        return spark.read.schema(edges.schema).parquet(path)

    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    content, before = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))), None
    while (now := edges.agg(*content).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("to"))
        down = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        smallest = down.groupBy("a").agg(F.min("b").alias("to"))
        others = down.join(smallest, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        edges = stored(others.union(smallest))
    return edges
