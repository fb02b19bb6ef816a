"""Company names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_company_names(company: DataFrame) -> DataFrame:
    """Pairs of names that inserting, deleting or replacing one character turns into each other.

    Names are compared in lower case, with runs of white space as one space.
    Each name is indexed by the hashes of what remains without one of its
    characters.  Two names that differ in one character agree in such a hash at
    the same place; a name that lacks a character has the other's hash itself.
    Only these candidates are compared.
    """
    plain = F.trim(F.regexp_replace(F.lower("name"), r"[ \t\r\n]+", " "))
    names = (company.select("id", plain.alias("name")).where("name != ''")
             .groupBy("name").agg(F.count(F.lit(1)).alias("companies"), F.min("id").alias("company_id")))
    rest = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda i: F.xxhash64(
        F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.char_length("name")))))
    shorter = names.select("company_id", F.posexplode(rest).alias("place", "hash"))
    other = shorter.select(F.col("company_id").alias("other_id"), "place", "hash")
    replaced = shorter.join(other, ["place", "hash"]).where("company_id < other_id").select("company_id", "other_id")
    whole = names.select(F.col("company_id").alias("other_id"), F.xxhash64("name").alias("hash"))
    missing = shorter.join(whole, "hash").select(F.least("company_id", "other_id").alias("company_id"),
                                                 F.greatest("company_id", "other_id").alias("other_id"))
    one, two = (names.select(F.struct("name", "companies", "company_id").alias(side), F.col("company_id").alias(key))
                for side, key in (("one", "company_id"), ("two", "other_id")))
    first, second = F.least("one", "two"), F.greatest("one", "two")
    return (replaced.union(missing).distinct().join(one, "company_id").join(two, "other_id")
            .where(F.levenshtein("one.name", "two.name") == 1)
            .select(first.alias("a"), second.alias("b"))
            .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                    F.col("a.companies").alias("companies_a"), F.col("b.companies").alias("companies_b"),
                    F.col("a.company_id").alias("company_id_a"), F.col("b.company_id").alias("company_id_b")))
