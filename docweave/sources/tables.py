"""Readers for the catalogue tables.

Each table is one Parquet dataset named after the table under a root folder. Readers always
pass the fixed schema, so column pruning and filter pushdown reach the scan and a stray
column or type change in the files fails loudly instead of changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docweave.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """The path of a table for a stream, which can't name a single file: a pattern that matches
    the table whether it is one file or a folder of files."""
    return f"{table_path(root, name)[:-1]}[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Catalogue:
    """The five relational tables a film document is built from.

    A data frame over Parquet keeps the list of files it was made with. Jobs that run on while
    the tables grow call :meth:`again` before each read.
    """

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame
    root: str | None = None

    def again(self) -> Catalogue:
        """The same tables with the files they have now, if they were read from a folder."""
        return self if self.root is None else scan_tables(self.film_work.sparkSession, self.root)


def scan_tables(spark: SparkSession, root: str) -> Catalogue:
    """Read the five catalogue tables under their fixed schemas."""
    return Catalogue(*(read_table(spark, root, n) for n in
                       ("film_work", "genre", "person", "genre_film_work", "person_film_work")),
                     root=root)
