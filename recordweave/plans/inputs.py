"""The contact tables a job reads from one folder, and where a job writes its outputs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from recordweave.plans.dedup import ContactSource
from recordweave.session import join_path, output_root
from recordweave.sources import tables as T
from recordweave.sources.files import fingerprint

# Raised when a run gives other results for the same input, so that results published before are not taken for its own.
RESULT_VERSION = 1


@dataclass
class ContactTables:
    """Lazily opened tables of one folder. Lookup lists are read once and kept on the driver."""

    spark: SparkSession
    folder: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    _codes: list[str] | None = field(default=None, repr=False)
    _free: list[str] | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.folder, name)

    @property
    def master(self) -> DataFrame:
        return self.table(T.MASTER)

    @property
    def leads(self) -> DataFrame:
        return self.table(T.LEADS)

    @property
    def requests(self) -> DataFrame:
        return self.table(T.REQUESTS)

    @property
    def area_codes(self) -> list[str]:
        if self._codes is None:
            self._codes = T.area_codes(self.spark, self.folder)
        return self._codes

    @property
    def free_domains(self) -> list[str]:
        if self._free is None:
            self._free = T.free_mail_domains(self.spark, self.folder)
        return self._free

    def master_source(self) -> ContactSource:
        return ContactSource(self.master, T.ORDER_COLUMN[T.MASTER])

    def leads_source(self) -> ContactSource:
        return ContactSource(self.leads, T.ORDER_COLUMN[T.LEADS])

    def job_folder(self, job: str) -> str:
        """Folder of ``job`` over this input folder; the same in every session, so that a stream can resume."""
        digest = hashlib.sha1(self.folder.rstrip("/").encode()).hexdigest()[:12]
        return join_path(output_root(self.spark), job, digest)

    def run_folder(self, job: str) -> str:
        """Output folder of this run of ``job``. Every run has its own, so results handed out earlier stay readable."""
        return join_path(self.job_folder(job), self.run_id)

    def published_folder(self, job: str, tables: Sequence[str]) -> str:
        """Folder where results of ``job`` over these tables are published; another one once a table's files change."""
        inputs = fingerprint(self.spark, *[join_path(self.folder, f"{name}.parquet") for name in (*tables, T.AREA_CODES, T.FREE_MAIL)])
        return join_path(self.job_folder(job), f"{RESULT_VERSION}-{inputs}")
