"""Numbered records on the file system that a cluster shares, each created once.

Writers agree on an order by it: of several that create the same number, one succeeds, and
the others learn that they didn't. A record appears with its whole content or not at all.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class RecordLog:
    """JSON records ``<number>.json`` in ``folder``.

    On local disks and mounts a record is linked to its name, which fails if the name is taken.
    On other file systems it is renamed without replacing, which is atomic on HDFS; an object
    store must offer the same for several writers to be safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark._jvm
        self._hadoop = jvm.org.apache.hadoop.fs
        self._io = jvm.org.apache.commons.io.IOUtils
        configuration = spark._jsc.hadoopConfiguration()
        path = self._hadoop.Path(folder)
        self._files = path.getFileSystem(configuration)
        self._folder = self._files.makeQualified(path)
        uri = self._folder.toUri()
        self._local = uri.getPath() if uri.getScheme() == "file" else None
        self._context = self._hadoop.FileContext.getFileContext(uri, configuration)
        self._never_replace = spark.sparkContext._gateway.new_array(
            getattr(self._hadoop, "Options$Rename"), 0)

    def _path(self, name: str):
        return self._hadoop.Path(self._folder, name)

    def numbers(self) -> list[int]:
        """The numbers in use, lowest first."""
        if not self._files.exists(self._folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def read(self, number: int) -> dict:
        stream = self._files.open(self._path(f"{number:012d}.json"))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create(self, number: int, record: dict) -> bool:
        """Write ``record`` under ``number``; False if that number is taken."""
        name, draft = f"{number:012d}.json", f".{uuid.uuid4().hex}.draft"
        self._files.mkdirs(self._folder)
        stream = self._files.create(self._path(draft), False)
        try:
            stream.write(json.dumps(record, sort_keys=True).encode())
        finally:
            stream.close()
        try:
            return self._publish(draft, name)
        finally:
            self._files.delete(self._path(draft), False)

    def _publish(self, draft: str, name: str) -> bool:
        if self._local is not None:
            try:
                os.link(f"{self._local}/{draft}", f"{self._local}/{name}")
            except FileExistsError:
                return False
            return True
        try:
            self._context.rename(self._path(draft), self._path(name), self._never_replace)
        except Py4JJavaError as error:
            if not error.java_exception.getClass().getName().endswith("FileAlreadyExistsException"):
                raise
            return False
        return True
