"""A versioned output store: every run writes into its own folder and becomes
visible all at once.

Layout under the store root:

  runs/<run_id>/<layer>/<name>/    Parquet tables of that run
  runs/<run_id>/exports/<name>/    CSV exports of that run
  runs/<run_id>/_run.json          what the run was computed from
  _published/<run_id>.json         manifest of a finished run: relation -> folder

Readers resolve relations through the newest manifest, so they never see a mix
of two runs, and a run that stops partway publishes nothing and leaves the
previous outputs whole. A restarted run over the same inputs reuses the finished
stages of the stopped run (Spark writes _SUCCESS only when a write completes) and
recomputes the rest in its own folder. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import importlib
import json
import pkgutil
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources import csvio


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it does not exist)."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that it appears whole: write a hidden temporary
    file next to it, then rename it into place."""
    fs, jpath = _jvm_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def code_version(packages: tuple[str, ...] = ("ledgermatch.functions", "ledgermatch.operators", "ledgermatch.plans")) -> str:
    """Hash of the source of the modules that compute stored results."""
    digest = hashlib.sha256()
    for package in packages:
        for module in sorted(pkgutil.iter_modules(importlib.import_module(package).__path__), key=lambda m: m.name):
            found = module.module_finder.find_spec(f"{package}.{module.name}")
            digest.update((found.loader.get_source(f"{package}.{module.name}") or "").encode())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str], settings: object) -> str:
    """Hash of the code, the settings and the input files (name, size, modification time)."""
    parts = [code_version(), repr(settings)]
    for p in paths:
        fs, jpath = _jvm_fs(spark, p)
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()


class Run:
    """One attempt at producing a full set of outputs."""

    def __init__(self, store: "OutputStore", run_id: str, reusable: dict[str, str]):
        self.store = store
        self.spark = store.spark
        self.run_id = run_id
        self.path = f"{store.root}/runs/{run_id}"
        self.outputs: dict[str, str] = {}
        self.reused: list[str] = []
        self._reusable = reusable

    def _place(self, key: str, folder: str) -> str:
        if key in self._reusable and path_exists(self.spark, self._reusable[key] + "/_SUCCESS"):
            self.reused.append(key)
            return self._reusable[key]
        return f"{self.path}/{folder}"

    def save(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write `df` as Parquet (unless a finished copy from a stopped run over
        the same inputs exists) and return the stored table."""
        key = f"{layer}.{name}"
        target = self._place(key, f"{layer}/{name}")
        if target.startswith(self.path):
            df.write.mode("errorifexists").parquet(target)
        self.outputs[key] = target
        return self.spark.read.parquet(target)

    def export_csv(self, df: DataFrame, name: str, single_file: bool = False) -> str:
        """Write `df` as a headed CSV export and return its folder."""
        key = f"exports.{name}"
        target = self._place(key, f"exports/{name}")
        if target.startswith(self.path):
            csvio.export_csv(df, target, single_file=single_file)
        self.outputs[key] = target
        return target

    def commit(self) -> dict:
        """Publish every output of this run at once."""
        manifest = {"run_id": self.run_id, "outputs": self.outputs,
                    "published_at": datetime.now(timezone.utc).isoformat()}
        write_text(self.spark, f"{self.store.root}/_published/{self.run_id}.json",
                   json.dumps(manifest, sort_keys=True))
        return manifest


class OutputStore:
    """Versioned outputs of one job under `root` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self, fingerprint: str, resume: bool = True) -> Run:
        """Start a run. With `resume`, finished stages of the newest unpublished
        run over the same fingerprint are reused."""
        published = {n[:-5] for n in list_names(self.spark, f"{self.root}/_published")
                     if n.endswith(".json")}
        reusable: dict[str, str] = {}
        if resume:
            for run_id in reversed(list_names(self.spark, f"{self.root}/runs")):
                if run_id in published:
                    break
                meta_path = f"{self.root}/runs/{run_id}/_run.json"
                if not path_exists(self.spark, meta_path):
                    continue
                meta = json.loads(read_text(self.spark, meta_path))
                if meta.get("fingerprint") == fingerprint:
                    reusable = {k: v for k, v in meta.get("planned", {}).items()}
                    reusable = {k: f"{self.root}/runs/{run_id}/{v}" for k, v in reusable.items()}
                break
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Run(self, f"{stamp}-{uuid.uuid4().hex[:8]}", reusable)

    def record_plan(self, run: Run, planned: dict[str, str], fingerprint: str) -> None:
        """Note what the run will write, so a later restart can find its stages."""
        write_text(self.spark, f"{run.path}/_run.json",
                   json.dumps({"fingerprint": fingerprint, "planned": planned}, sort_keys=True))

    def latest_manifest(self) -> dict | None:
        names = [n for n in list_names(self.spark, f"{self.root}/_published")
                 if n.endswith(".json")]
        if not names:
            return None
        return json.loads(read_text(self.spark, f"{self.root}/_published/{names[-1]}"))

    def load(self, layer: str, name: str) -> DataFrame:
        """A relation of the newest published run."""
        manifest = self.latest_manifest()
        if manifest is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(manifest["outputs"][f"{layer}.{name}"])
