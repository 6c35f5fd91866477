"""Run tracking: per-step output directories and the completion records used to resume a flow."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from itertools import chain, count
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.sources import files
from shoptrail.sources.datasets import from_records
from shoptrail.sources.scratch import new_scratch_path, unique_name

logger = logging.getLogger(__name__)

STEP_RECORDS_DIR = "steps"
STEP_RECORD_SCHEMA = """
    flow string, run_id string, step string, produced_by string, path string, metrics map<string, double>"""


@dataclass(frozen=True)
class Step:
    """The record of a completed step. ``dataset`` and ``schema`` are set when its output is a table."""

    step: str
    produced_by: str
    path: str
    inputs: Any
    metrics: dict[str, float | None]
    dataset: str | None = None
    schema: str | None = None


class Run:
    """One execution of a flow, stored in ``<output_dir>/<flow>/<run_id>``.

    A step is complete once its record exists, which is written after all of its output. A step is
    skipped if this run, or its ``origin`` run, has completed it with the same inputs. Each attempt
    writes to its own directory, so no output is overwritten and partial output is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        flow: str,
        run_id: str,
        origin: str | None = None,
    ):
        self.spark = spark
        self.flow = flow
        self.run_id = run_id
        self.folder = files.join(output_dir, flow, run_id)
        self._origin_folders = [files.join(output_dir, flow, origin)] if origin else []
        if not all(
            files.exists(spark, origin_dir) for origin_dir in self._origin_folders
        ):
            raise FileNotFoundError(
                f"Flow {flow!r} has no run {origin!r} in {output_dir}"
            )

    @classmethod
    def fresh(
        cls, spark: SparkSession, flow: str, output_dir: str | None = None
    ) -> Self:
        """Create a run with a unique id in ``output_dir``, defaulting to the shared scratch directory."""
        return cls(
            spark,
            output_dir or new_scratch_path(spark, "runs"),
            flow,
            unique_name("run"),
        )

    def step(
        self, name: str, inputs: Any, step_fn: Callable[[str], dict | None]
    ) -> Step:
        """Run ``step_fn``, which writes to a new directory and returns metrics. ``inputs`` are its paths and settings."""
        return self._once(
            name,
            inputs,
            lambda step_dir: Step(
                name, self.run_id, step_dir, inputs, step_fn(step_dir) or {}
            ),
        )

    def dataset(
        self,
        name: str,
        dataset_name: str,
        inputs: Any,
        build_fn: Callable[[], DataFrame],
        metrics_fn: Callable[[DataFrame], dict] | None = None,
    ) -> Step:
        """Run a step that writes the result of ``build_fn`` as Parquet; ``metrics_fn`` receives the data read back."""

        def write_dataset(step_dir: str) -> Step:
            df = build_fn()
            path = files.join(step_dir, dataset_name)
            df.write.parquet(path, compression="zstd")
            written_df = self.spark.read.schema(df.schema).parquet(path)
            metrics = metrics_fn(written_df) if metrics_fn else {}
            return Step(
                name,
                self.run_id,
                path,
                inputs,
                metrics,
                dataset_name,
                written_df.schema.toDDL(),
            )

        return self._once(name, inputs, write_dataset)

    def read(self, step: Step) -> DataFrame:
        """Read the output of a dataset step."""
        return self.spark.read.schema(step.schema).parquet(step.path)

    def path_of(self, name: str) -> str | None:
        """Return the output path of a step in this run, or None if the step has not completed."""
        step = self._record(self.folder, name)
        return step.path if step else None

    def finished_steps(self) -> list[Step]:
        """Return this run's completed steps, including those reused from its origin run."""
        filenames = files.list_directory(
            self.spark, files.join(self.folder, STEP_RECORDS_DIR)
        )
        return [
            step
            for filename in filenames
            if (step := self._record(self.folder, filename.removesuffix(".json")))
        ]

    def dataset_sizes(self) -> DataFrame:
        """Return the step name, producing run and ``row_count`` of each dataset in this run."""
        sizes_df = from_records(
            self.spark, [], "step string, produced_by string, row_count bigint"
        )
        for step in self.finished_steps():
            if step.dataset:
                sizes_df = sizes_df.union(
                    self.read(step).agg(
                        lit(step.step), lit(step.produced_by), F.count("*")
                    )
                )
        return sizes_df

    def _once(self, name: str, inputs: Any, execute_fn: Callable[[str], Step]) -> Step:
        for run_dir in [self.folder, *self._origin_folders]:
            step = self._record(run_dir, name)
            if step and step.inputs == json.loads(json.dumps(inputs)):
                logger.info(
                    "Step %s: using the output of run %s", name, step.produced_by
                )
                return step if run_dir == self.folder else self._finish(step)
        logger.info("Step %s: running", name)
        return self._finish(execute_fn(self._unused_folder(name)))

    def _unused_folder(self, name: str) -> str:
        existing_names = files.list_directory(self.spark, self.folder)
        candidates = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
        return files.join(
            self.folder,
            next(
                candidate for candidate in candidates if candidate not in existing_names
            ),
        )

    def _finish(self, step: Step) -> Step:
        record = {"flow": self.flow, "run_id": self.run_id, **asdict(step)}
        files.write_json(
            self.spark,
            files.join(self.folder, STEP_RECORDS_DIR, f"{step.step}.json"),
            record,
        )
        return step

    def _record(self, run_dir: str, name: str) -> Step | None:
        """Load a step record, or return None if it is missing or was only partially written."""
        path = files.join(run_dir, STEP_RECORDS_DIR, f"{name}.json")
        if not files.exists(self.spark, path):
            return None
        try:
            record = files.read_json(self.spark, path)
        except json.JSONDecodeError:
            return None
        return Step(**{field.name: record[field.name] for field in fields(Step)})


def run_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the completed steps and metrics of every run in ``output_dir``, for comparing experiments."""
    record_dirs = [
        record_dir
        for flow in files.list_directory(spark, output_dir)
        for run_id in files.list_directory(spark, files.join(output_dir, flow))
        if files.exists(
            spark, record_dir := files.join(output_dir, flow, run_id, STEP_RECORDS_DIR)
        )
    ]
    records_df = spark.read.schema(STEP_RECORD_SCHEMA).json(record_dirs, multiLine=True)
    return records_df.filter(col("step").isNotNull()).orderBy("flow", "run_id", "step")
