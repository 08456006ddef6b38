"""All tables read as streams: any order of arrival gives the collection of the whole tables."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from docweave.schemas import TABLES
from docweave.sources.tables import read_table
from docweave.streaming import tables as table_streams


def deliver(root, name, rows, part):
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows, os.path.join(folder, f"part-{part}.parquet"))


def outdated(people):
    """Made-up earlier versions of persons: another name and an older stamp."""
    names = pa.array([f"formerly {i}" for i in range(people.num_rows)])
    day = pa.scalar(86_400_000_000, pa.duration("us"))
    stamps = pc.subtract(people["modified"].cast(pa.timestamp("us", "UTC")), day)
    return (people.set_column(people.column_names.index("full_name"), "full_name", names)
            .set_column(people.column_names.index("modified"), "modified", stamps))


def test_films_of_edited_persons_come_straight_from_the_links(spark, tmp_path, capsys):
    arrived = table_streams.CatalogueState(spark, str(tmp_path))
    persons = spark.createDataFrame([("p1",)], "id string")
    assert arrived.linked("person_film_work", "person_id", persons).isEmpty()
    links = [{"id": f"l{i}", "film_work_id": film, "person_id": person}
             for i, (film, person) in enumerate([("f1", "p1"), ("f2", "p1"), ("f3", "p2")])]
    arrived.add("person_film_work", spark.createDataFrame(links, TABLES["person_film_work"]), 0, "w")
    found = arrived.linked("person_film_work", "person_id", persons)
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(r["id"] for r in found.collect()) == ["f1", "f2"]
