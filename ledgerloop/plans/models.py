"""Model jobs: prepare a batch, fit, choose the tree count, register, save, reload and score.

What a training job leaves under its root: ``registrations`` (numbered files; creating the next number is what
registers a model, so parallel jobs get distinct versions), ``models`` (one folder per version), ``run_log``,
``job_events`` and ``events`` (JSON), and the keyed tables ``registry``, ``jobs`` and ``results`` with their current state.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloop.operators import jobs
from ledgerloop.operators import split as sp
from ledgerloop.operators import training as tr
from ledgerloop.operators.evaluation import auc_of_counts, score_counts
from ledgerloop.operators.features import FittedPreprocessor, feature_frame
from ledgerloop.operators.registry import with_promotions
from ledgerloop.operators.stored_models import StoredModel, read_saved
from ledgerloop.plans.evaluation import report
from ledgerloop.plans.registry import update_registry
from ledgerloop.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ledgerloop.session import cut_lineage, new_run_dir, shared_dir
from ledgerloop.sources.files import create_once, names, read_text, state_of
from ledgerloop.sources.keyed_table import KeyedTable
from ledgerloop.sources.tables import read_batches, read_table, read_txns, table_path

# Models fitted or loaded by this process, and a lock for each, so that parallel jobs fit none twice.
_FITTED: dict[str, tr.TrainedModel] = {}
_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


#: So many jobs are recorded, fitted and registered together; their models are held on the driver meanwhile.
JOBS_TOGETHER = 500
#: Threads that write the small files of jobs.
WRITERS = 8


class TrainingError(RuntimeError):
    """A training request that cannot run: unknown or untrainable batch."""


@dataclass(frozen=True)
class Job:
    """A request for a model. With ``refused`` it fails for that reason at once."""

    job_id: str
    batch_id: int | None
    dataset_version: str | None = None
    overrides: str | dict | None = None
    notes: str | None = None
    job_type: str = "training"
    triggered_at: datetime | None = None
    refused: str | None = None

    @property
    def run_id(self) -> str:
        return hashlib.md5(self.job_id.encode()).hexdigest()


@dataclass
class Evaluated:
    """A fitted model with its settings, its metrics on the validation rows and the sizes of its data."""

    model: StoredModel
    settings: dict
    metrics: dict
    summary: dict
    seconds: float


#: By batch, a model or why there can't be one.
Fitted = dict[int, Evaluated | TrainingError]


def resolve_request(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                    dataset_version: str | None = None) -> int:
    """An explicit catalogued batch, else the latest batch of the version by created_at then id."""
    batches = read_batches(spark, tables_dir)
    if batch_id is not None:
        if batches.where(F.col("id") == int(batch_id)).limit(1).count() == 0:
            raise TrainingError(f"no catalogued batch has id {batch_id}")
        return int(batch_id)
    if dataset_version is None:
        raise TrainingError("a training request needs a batch id or a dataset version")
    row = batches.where(F.col("dataset_version") == dataset_version).orderBy(
        F.col("created_at").desc(), F.col("id").desc()).select("id").first()
    if row is None:
        raise TrainingError(f"dataset version {dataset_version} has no batch")
    return int(row["id"])


def _untrainable(status: Row) -> TrainingError:
    return TrainingError(f"Batch {status['batch_id']} cannot be trained on: {status['reason']}")


def prepare(spark: SparkSession, tables_dir: str, batch_id: int, fraction: float = 0.2, seed: int = 42,
            nrows: int | None = None) -> tuple[DataFrame, FittedPreprocessor]:
    """Checked, split rows of one batch with a preprocessor fitted on its training rows only."""
    txns = read_txns(spark, tables_dir).where(F.col("batch_id") == int(batch_id))
    if nrows is not None:
        txns = txns.where(F.col("line_no") <= F.lit(int(nrows)))
    counts = sp.class_counts(txns)
    ids = spark.createDataFrame([(int(batch_id),)], "batch_id long")
    status = sp.trainability(ids, counts, fraction).first()
    if not status["trainable"]:
        raise _untrainable(status)
    quotas = sp.class_quotas(counts, fraction)
    ff = feature_frame(txns)
    split = sp.assign_split(ff, quotas, seed)
    split = cut_lineage(split)
    pre = FittedPreprocessor.fit(split.where("NOT is_validation"))
    return split, pre


def prepare_dataset(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                    dataset_version: str | None = None, fraction: float = 0.2, seed: int = 42,
                    nrows: int | None = None, root: str | None = None) -> DataFrame:
    """A training request's rows with seeded split flags and fitted feature vectors.

    The rows are written under ``root``, beside the fitted medians, type mode and categories.
    """
    folder = f"{root or new_run_dir(spark, 'prepared')}/{uuid.uuid4().hex[:12]}"
    if batch_id is None and dataset_version is None:
        batch_id = default_batch(spark, tables_dir)
    b = resolve_request(spark, tables_dir, batch_id, dataset_version)
    rows, pre = prepare(spark, tables_dir, b, fraction, seed, nrows)
    rows.selectExpr("batch_id", "line_no", "is_validation", f"{pre.features_array_sql()} AS features", "label").write.parquet(
        f"{folder}/rows")
    fitted = (dict(zip(NUMERIC_FEATURES, pre.fill_values, strict=True)), pre.type_mode, pre.categories)
    spark.createDataFrame([fitted], "medians map<string,double>, type_mode string, categories array<string>").coalesce(1).write.parquet(
        f"{folder}/fitted")
    return spark.read.parquet(f"{folder}/rows")


def default_batch(spark: SparkSession, tables_dir: str) -> int:
    """The smallest trainable catalogued batch."""
    counts = sp.class_counts(read_txns(spark, tables_dir))
    ids = read_batches(spark, tables_dir).select(F.col("id").alias("batch_id"))
    row = sp.trainability(ids, counts).where("trainable").agg(F.min("batch_id")).first()
    if row[0] is None:
        raise TrainingError("no catalogued batch can be trained on")
    return int(row[0])


def train_batch(spark: SparkSession, tables_dir: str, batch_id: int, overrides: str | dict | None = None,
                fraction: float = 0.2, seed: int = 42) -> tr.TrainedModel:
    """The model fitted on a batch. It is kept in the shared folder, so later processes load it as long as the rows are the same."""
    settings = tr.resolve_settings(overrides)
    about = [table_path(tables_dir, "txns"), state_of(spark, table_path(tables_dir, "txns")), int(batch_id), settings, fraction, seed]
    key = hashlib.sha256(json.dumps(about, sort_keys=True).encode()).hexdigest()[:32]
    with _LOCKS[key]:
        if key not in _FITTED:
            folder = f"{shared_dir(spark)}/ledgerloop/fitted/{key}"
            if names(spark, folder):
                kept = json.loads(read_text(spark, f"{folder}/current.json"))
                _FITTED[key] = tr.TrainedModel(settings, read_saved(spark, kept["path"]), [tuple(a) for a in kept["auc"]])
            else:
                rows, pre = prepare(spark, tables_dir, batch_id, fraction, seed)
                fitted = tr.fit(rows, pre, settings)
                fitted.prepared = rows
                path = new_run_dir(spark, "fitted-model")
                fitted.model.save(spark, path)
                create_once(spark, f"{folder}/current.json", json.dumps({"path": path, "auc": fitted.iteration_auc}))
                _FITTED[key] = fitted
        return _FITTED[key]


def train_classifier(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                     overrides: str | dict | None = None) -> DataFrame:
    """Fit on one batch's training rows; the settings used, trees kept and validation ROC-AUC."""
    b = default_batch(spark, tables_dir) if batch_id is None else int(batch_id)
    m = train_batch(spark, tables_dir, b, overrides)
    s = m.settings
    return spark.createDataFrame(
        [(b, s["iterations"], s["depth"], s["learning_rate"], s["subsample"], s["random_seed"], m.n_trees,
          m.validation_auc)],
        "batch_id long, max_iterations int, depth int, learning_rate double, subsample double, seed long, "
        "n_trees int, validation_auc double",
    )


def best_iteration(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                   overrides: str | dict | None = None) -> DataFrame:
    """Validation ROC-AUC of the first k trees for every k up to the stopping round."""
    b = default_batch(spark, tables_dir) if batch_id is None else int(batch_id)
    m = train_batch(spark, tables_dir, b, overrides)
    return spark.createDataFrame(
        [(b, k, auc, k == m.n_trees) for k, auc in m.iteration_auc],
        "batch_id long, iteration int, auc double, is_best boolean",
    )


def champion(spark: SparkSession, tables_dir: str):
    """The current champion registration (status 'best')."""
    row = with_promotions(read_table(spark, tables_dir, "registrations")).where("status = 'best'").first()
    if row is None:
        raise LookupError("no registered model")
    return row


def champion_model(spark: SparkSession, tables_dir: str) -> tuple[object, tr.TrainedModel]:
    """The champion registration and the model fitted for it (its batch and its settings)."""
    reg = champion(spark, tables_dir)
    return reg, train_batch(spark, tables_dir, reg["training_batch_id"], reg["hyperparameters"])


def score_transactions(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every transaction scored by the champion: probability, predicted class and version."""
    reg, m = champion_model(spark, tables_dir)
    rows = feature_frame(read_txns(spark, tables_dir))
    return tr.score(m.model, rows, threshold).selectExpr(
        "batch_id", "line_no", "fraud_score", "prediction", f"'{reg['model_version']}' AS model_version")


def champion_batch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion's ROC-AUC and average precision on every labelled batch."""
    reg, m = champion_model(spark, tables_dir)
    scored = tr.score(m.model, feature_frame(read_txns(spark, tables_dir)).where("label IS NOT NULL"))
    counts = cut_lineage(score_counts(scored, ["batch_id"], "fraud_score"))  # read several times below, scored once
    return auc_of_counts(counts, ["batch_id"]).selectExpr(
        "batch_id", "CAST(n_positive + n_negative AS BIGINT) AS n_rows", "n_positive", "roc_auc", "pr_auc",
        f"batch_id = {int(reg['training_batch_id'])} AS is_training_batch")


def save_model(spark: SparkSession, model: StoredModel, path: str, metrics: dict) -> str:
    """Write a fitted model and its metrics under a new folder inside the version's folder.

    Every save gets its own attempt folder, so nothing saved before is replaced; returns it.
    """
    target = f"{path}/{uuid.uuid4().hex[:12]}"
    model.save(spark, target)
    create_once(spark, f"{target}/metrics.json", json.dumps(metrics, sort_keys=True))
    return target


def model_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save the champion's model by version, reload it, and compare scores on every row."""
    root = root or new_run_dir(spark, "models")
    reg, m = champion_model(spark, tables_dir)
    path = save_model(spark, m.model, f"{root}/models/{reg['model_version']}", {"validation_auc": m.validation_auc, "n_trees": m.n_trees})
    # One pass: the fitted model's score is kept, then the reloaded model scores the same row.
    first = tr.score(m.model, feature_frame(read_txns(spark, tables_dir))).withColumnRenamed("fraud_score", "score_saved").drop("prediction")
    both = tr.score(read_saved(spark, path), first).withColumnRenamed("fraud_score", "score_loaded")
    return both.selectExpr("batch_id", "line_no", "score_saved", "score_loaded", "score_saved = score_loaded AS equal")


def job_id_for(request_key: str) -> str:
    """'train_' plus 12 hex digits derived from the request, so a retry gets the same id."""
    return "train_" + hashlib.sha256(request_key.encode()).hexdigest()[:12]


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


def _append_job_events(spark: SparkSession, root: str, states: Iterable[tuple[Job, str]], **about) -> None:
    """One write to the jobs' log, with a line for each job and status; ``about`` holds further fields by job id."""
    lines = [json.dumps({"job_id": job.job_id, "job_type": job.job_type, "status": status, "event_at": _now(), "batch_id": job.batch_id,
                         "dataset_version": job.dataset_version, "error_message": None, "run_id": None,
                         **{name: values[job.job_id] for name, values in about.items()}}) for job, status in states]
    if lines:
        create_once(spark, f"{root}/job_events/{uuid.uuid4().hex}.json", "\n".join(lines))


def _publish(spark: SparkSession, root: str, queue: str, body: str) -> None:
    """Puts a message into the table of events, once however often it is called."""
    name = hashlib.sha256(f"{queue} {body}".encode()).hexdigest()
    create_once(spark, f"{root}/events/{name}.json", json.dumps({"queue": queue, "body": body, "delivered_at": _now()}))


def _fmt(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (list, tuple)):
        return ",".join(str(x) for x in v)
    return str(v)


def run_log_rows(run_id: str, settings: dict, summary: dict, tags: dict, metrics: dict) -> list[tuple]:
    rows = [(run_id, "param", k, _fmt(v)) for k, v in sorted(settings.items())]
    rows += [(run_id, "dataset", k, _fmt(v)) for k, v in summary.items()]
    rows += [(run_id, "feature", "numeric_features", _fmt(NUMERIC_FEATURES)),
             (run_id, "feature", "categorical_features", _fmt(CATEGORICAL_FEATURES))]
    rows += [(run_id, "tag", k, _fmt(v)) for k, v in tags.items()]
    rows += [(run_id, "metric", k, _fmt(v)) for k, v in metrics.items()]
    return rows


RUN_LOG_SCHEMA = "run_id string, kind string, key string, value string"
RESULT_SCHEMA = ("job_id string, batch_id long, job_status string, error_message string, model_version string, "
                 "primary_metric double, status string")
JOB_EVENT_SCHEMA = ("job_id string, job_type string, status string, event_at timestamp, batch_id long, dataset_version string, "
                    "error_message string, run_id string")
REGISTRATION_SCHEMA = (
    "reg_id long, registered_at timestamp, dataset_version string, training_batch_id long, primary_metric double, algorithm string, "
    "hyperparameters string, run_id string, model_path string, metrics_path string, notes string, triggered_at timestamp")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of small JSON files that are created once each; empty if there are none yet."""
    return spark.read.schema(schema).json(path) if names(spark, path) else spark.createDataFrame([], schema)


def train_and_register(spark: SparkSession, tables_dir: str, batch_id: int | list[int] | None = None,
                       dataset_version: str | None = None, overrides: str | dict | None = None,
                       notes: str | None = None, job_type: str = "training", root: str | None = None,
                       triggered_at: datetime | dict[int, datetime] | None = None, fitted: Fitted | None = None) -> DataFrame:
    """A training job end to end: resolve, prepare, fit, evaluate, save, register, promote, announce.

    The job id follows from the request. A job that was stopped goes on when it is called again with
    the same ``root``, and a registered model isn't trained again. A job that fails for any reason ends as
    ``failed`` with the error; calling it again is a new attempt.

    A list of batches is a job for each, registered in this order; ``triggered_at`` may then differ by batch.
    ``fitted`` holds models of ``train_batches`` with these overrides, which aren't fitted again.
    """
    root = root or new_run_dir(spark, "training")
    if batch_id is None and dataset_version is None:
        batch_id = default_batch(spark, tables_dir)
    asked = []
    for b in batch_id if isinstance(batch_id, list) else [batch_id]:
        request = {"batch_id": b, "dataset_version": dataset_version, "overrides": overrides, "job_type": job_type}
        asked.append(Job(job_id_for(json.dumps(request, sort_keys=True, default=str)), b, dataset_version, overrides, notes, job_type,
                         triggered_at.get(b) if isinstance(triggered_at, dict) else triggered_at))
    run_jobs(spark, tables_dir, root, asked, fitted=fitted)
    _keep_job_table(spark, root)
    return results(spark, root).read().where(F.col("job_id").isin([job.job_id for job in asked]))


def results(spark: SparkSession, root: str) -> KeyedTable:
    """The latest outcome of every job under ``root``."""
    return KeyedTable(spark, f"{root}/results", ["job_id"])


def _keep_job_table(spark: SparkSession, root: str) -> None:
    KeyedTable(spark, f"{root}/jobs", ["job_id"]).merge(
        lambda: jobs.job_state(read_log(spark, f"{root}/job_events", JOB_EVENT_SCHEMA)))


def run_jobs(spark: SparkSession, tables_dir: str, root: str, asked: list[Job], at_once: int = 4,
             fitted: Fitted | None = None) -> None:
    """One attempt at each of these jobs that isn't completed yet, many of them together. They are registered in the given order."""
    for start in range(0, len(asked), JOBS_TOGETHER):
        _run_together(spark, tables_dir, root, asked[start : start + JOBS_TOGETHER], at_once, fitted or {})


def _run_together(spark: SparkSession, tables_dir: str, root: str, asked: list[Job], at_once: int,
                  fitted: Fitted) -> None:
    of_these = F.col("job_id").isin([job.job_id for job in asked])
    done = results(spark, root).read()
    completed = set() if done is None else {r["job_id"] for r in done.where(of_these & (F.col("job_status") == "completed")).select("job_id").collect()}
    waiting = [job for job in asked if job.job_id not in completed]
    if not waiting:
        return
    written = read_log(spark, f"{root}/job_events", JOB_EVENT_SCHEMA).where(of_these)
    last = {r["job_id"]: r["status"] for r in written.groupBy("job_id").agg(F.max_by("status", "event_at").alias("status")).collect()}
    _append_job_events(spark, root, [(job, "queued") for job in waiting if job.job_id not in last])
    _append_job_events(spark, root, [(job, "running") for job in waiting if last.get(job.job_id) != "running"])
    errors = {job.job_id: job.refused for job in waiting if job.refused}

    def attempt(step: Callable, job: Job):
        """What the step returns; whatever stops a job, its state must say so, and the others go on."""
        try:
            return step(job)
        except Exception as e:
            errors[job.job_id] = str(e)
            return None

    registered = _registered(spark, root, waiting)
    untrained = [job for job in waiting if job.job_id not in errors and job.run_id not in registered]
    plain = {job.batch_id for job in untrained if job.batch_id is not None and not job.overrides}
    if len(plain - fitted.keys()) > 1:
        fitted = fitted | train_batches(spark, tables_dir, sorted(plain - fitted.keys()))

    def evaluated(job: Job) -> Evaluated:
        known = None if job.overrides else fitted.get(job.batch_id)
        if isinstance(known, TrainingError):
            raise known
        return known or _evaluated(spark, tables_dir, resolve_request(spark, tables_dir, job.batch_id, job.dataset_version), job.overrides)

    with ThreadPoolExecutor(at_once) as pool:
        models = list(pool.map(lambda job: attempt(evaluated, job), untrained))
    ready = [(job, model) for job, model in zip(untrained, models, strict=True) if model]
    if ready:
        errors |= register(spark, tables_dir, root, ready)
    rows = [(job.job_id, job.batch_id, "failed", errors[job.job_id], None, None, None) for job in waiting if job.job_id in errors]
    finished = [job for job in waiting if job.job_id not in errors]
    if finished:
        try:
            rows += _announce(spark, tables_dir, root, finished)
        except Exception as e:
            errors |= {job.job_id: str(e) for job in finished}
            rows += [(job.job_id, job.batch_id, "failed", str(e), None, None, None) for job in finished]
    _append_job_events(spark, root, [(job, "failed") for job in waiting if job.job_id in errors], error_message=errors)
    results(spark, root).merge(spark.createDataFrame(rows, RESULT_SCHEMA))


def registrations(spark: SparkSession, root: str) -> DataFrame:
    """The models that jobs under ``root`` have registered."""
    return read_log(spark, f"{root}/registrations", REGISTRATION_SCHEMA)


def _registered(spark: SparkSession, root: str, asked: list[Job]) -> set[str]:
    """The runs of these jobs that have registered their model."""
    runs = registrations(spark, root).where(F.col("run_id").isin([job.run_id for job in asked]))
    return {r["run_id"] for r in runs.select("run_id").collect()}


def _registry(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    return read_table(spark, tables_dir, "registrations").unionByName(registrations(spark, root), allowMissingColumns=True)


def best_metric(spark: SparkSession, tables_dir: str, root: str) -> float | None:
    """The metric that a new model must exceed to be promoted."""
    return _registry(spark, tables_dir, root).agg(F.max("primary_metric")).first()[0]


METRICS = ["roc_auc", "pr_auc", "precision", "recall", "f1_score", "accuracy",
           "precision_threshold", "recall_threshold", "f1_threshold", "accuracy_threshold"]


def _evaluated(spark: SparkSession, tables_dir: str, b: int, overrides: str | dict | None) -> Evaluated:
    """The model of one batch of any size."""
    started = time.time()
    m = train_batch(spark, tables_dir, b, overrides)
    if m.prepared is None:
        m.prepared, _ = prepare(spark, tables_dir, b)
    valid = tr.score(m.model, m.prepared.where("is_validation"))
    rep = report(valid.select(F.lit(b).alias("batch_id"), F.col("fraud_score").alias("score"), "label"), ["batch_id"]).first()
    version = read_batches(spark, tables_dir).where(F.col("id") == b).first()["dataset_version"]
    summary = {**m.prepared.agg(*_summary()).first().asDict(), "dataset_version": version, "batch_id": b}
    return Evaluated(m.model, m.settings, {k: rep[k] for k in METRICS}, summary, time.time() - started)


def train_batches(spark: SparkSession, tables_dir: str, batch_ids: list[int]) -> Fitted:
    """The models of many batches with the default settings, fitted side by side in one pass over their rows.

    Batches that can't be trained on have the error instead. Those whose rows don't fit into one task are left out.
    """
    started = time.time()
    settings = tr.resolve_settings(None)
    txns = read_txns(spark, tables_dir).where(F.col("batch_id").isin(batch_ids))
    counts = cut_lineage(sp.class_counts(txns))
    versions = read_batches(spark, tables_dir).where(F.col("id").isin(batch_ids)).select(F.col("id").alias("batch_id"), "dataset_version").dropDuplicates(["batch_id"])
    state = cut_lineage(sp.trainability(versions.select("batch_id"), counts))
    refused = {r["batch_id"]: _untrainable(r) for r in state.where("NOT trainable").collect()}
    usable = state.where(f"trainable AND rows_count <= {tr.ROWS_PER_PARTITION}").select("batch_id")
    quotas = cut_lineage(sp.class_quotas(counts.join(usable, "batch_id", "left_semi")))
    prepared = cut_lineage(sp.assign_split(feature_frame(txns), quotas))
    found = tr.fit_batches(prepared, settings, max(len(batch_ids), spark.sparkContext.defaultParallelism))
    scored = found.select("batch_id", F.explode(F.arrays_zip("scores", "labels")).alias("_s")).select(
        "batch_id", F.col("_s.scores").alias("score"), F.col("_s.labels").alias("label"))
    metrics = {r["batch_id"]: {k: r[k] for k in METRICS} for r in report(cut_lineage(scored), ["batch_id"]).collect()}
    summaries = {r["batch_id"]: r.asDict() for r in prepared.groupBy("batch_id").agg(*_summary()).join(versions, "batch_id").collect()}
    models = {r["batch_id"]: StoredModel(None, r["fill_values"], r["type_mode"], r["categories"], r["bias"], [tuple(t) for t in r["trees"]])
              for r in found.drop("scores", "labels", "aucs").collect()}
    share = (time.time() - started) / max(len(models), 1)
    return refused | {b: Evaluated(model, settings, metrics[b], summaries[b], share) for b, model in models.items()}


def _log(spark: SparkSession, root: str, name: str, rows: list[tuple]) -> None:
    keys = ("run_id", "kind", "key", "value")
    create_once(spark, f"{root}/run_log/{name}.json", "\n".join(json.dumps(dict(zip(keys, r, strict=True))) for r in rows))


def register(spark: SparkSession, tables_dir: str, root: str, waiting: list[tuple[Job, Evaluated]]) -> dict[str, str]:
    """Log each run, save its model under the next free version and register it, in order; returns the errors by job id.

    Whoever creates a registration's file first has the version. Jobs that come second take the next ones.
    """
    errors: dict[str, str] = {}

    def save(job: Job, done: Evaluated, version: str) -> str | None:
        try:
            _log(spark, root, job.run_id, run_log_rows(job.run_id, done.settings, done.summary, {"job_id": job.job_id}, {
                **done.metrics, "best_iteration": len(done.model.trees), "duration_seconds": done.seconds}))
            return save_model(spark, done.model, f"{root}/models/{version}", done.metrics)
        except Exception as e:
            errors[job.job_id] = str(e)
            return None

    while waiting:
        number = len(names(spark, f"{root}/registrations")) + 1
        last = _registry(spark, tables_dir, root).agg(
            F.count(F.lit(1)).alias("n"), F.max("reg_id").alias("id"), F.unix_micros(F.max("registered_at")).alias("at")).first()
        # Versions follow the order of registration, also when clocks differ.
        at = max(time.time_ns() // 1000, (last["at"] or 0) + 1)
        with ThreadPoolExecutor(WRITERS) as pool:
            paths = list(pool.map(lambda i: save(*waiting[i], f"v{int(last['n']) + 1 + i:03d}"), range(len(waiting))))
        for i, ((job, done), path) in enumerate(zip(waiting, paths, strict=True)):
            if path is None:
                break
            row = {
                "reg_id": int(last["id"] or 0) + 1 + i,
                "registered_at": datetime.fromtimestamp((at + i) // 10**6, timezone.utc).replace(microsecond=(at + i) % 10**6).isoformat(),
                "model_path": path, "metrics_path": f"{path}/metrics.json", "dataset_version": done.summary["dataset_version"],
                "training_batch_id": done.summary["batch_id"], "primary_metric": done.metrics["roc_auc"], "algorithm": "boosted trees",
                "hyperparameters": json.dumps(done.settings, sort_keys=True), "run_id": job.run_id, "notes": job.notes,
                "triggered_at": job.triggered_at and job.triggered_at.isoformat()}
            if not create_once(spark, f"{root}/registrations/{number + i:09d}.json", json.dumps(row)):
                break
        else:
            return errors
        waiting = [pair for pair in waiting[i:] if pair[0].job_id not in errors]
    return errors


def _announce(spark: SparkSession, tables_dir: str, root: str, finished: list[Job]) -> list[tuple]:
    """What follows registrations: statuses, the jobs' end and their messages. Returns the result rows."""
    update_registry(spark, root, lambda: _registry(spark, tables_dir, root))
    ours = with_promotions(_registry(spark, tables_dir, root)).where(F.col("run_id").isin([job.run_id for job in finished]))
    found = {r["run_id"]: r for r in ours.orderBy("reg_id").collect()}

    def publish(job: Job) -> None:
        reg = found[job.run_id]
        _log(spark, root, f"{job.run_id}-version", [(job.run_id, "tag", "model_version", reg["model_version"])])
        body = {"model_version": reg["model_version"], "mlflow_run_id": job.run_id, "primary_metric": reg["primary_metric"]}
        messages = {"training_completed": {**body, "job_id": job.job_id}}
        if reg["promoted"]:
            messages["model_deployed"] = {**body, "model_path": reg["model_path"], "service": "inference-service"}
        for queue, fields in messages.items():
            _publish(spark, root, queue, json.dumps({"event_type": queue, **fields}, sort_keys=True))

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(publish, finished))
    by_job = {job.job_id: found[job.run_id] for job in finished}
    _append_job_events(spark, root, [(job, "completed") for job in finished], run_id={job.job_id: job.run_id for job in finished}, **{
        to: {j: r[c] for j, r in by_job.items()} for to, c in (("batch_id", "training_batch_id"), ("dataset_version", "dataset_version"))})
    return [(j, r["training_batch_id"], "completed", None, r["model_version"], r["primary_metric"], "best" if r["promoted"] else "validated")
            for j, r in by_job.items()]


def train_open_jobs(spark: SparkSession, tables_dir: str, root: str | None = None, at_once: int = 4) -> DataFrame:
    """A new attempt at every job that never completed, all batches that fit into a task side by side, ``at_once`` of the larger ones.

    Jobs whose batch can't be found or trained on fail for that reason, and the others go on.
    """
    root = root or new_run_dir(spark, "open-jobs")
    events, batches = read_table(spark, tables_dir, "job_events"), read_batches(spark, tables_dir)
    still_open = jobs.job_state(events).where("status != 'completed'").select("job_id", "job_type")
    resolved = jobs.resolve(jobs.job_requests(events), batches).select("job_id", "resolved_batch_id", "dataset_version", "resolution")
    state = sp.trainability(batches.select(F.col("id").alias("resolved_batch_id")).withColumnRenamed("resolved_batch_id", "batch_id"),
                            sp.class_counts(read_txns(spark, tables_dir))).select(F.col("batch_id").alias("resolved_batch_id"), "trainable", "reason")
    asked = still_open.join(resolved, "job_id").join(state, "resolved_batch_id", "left").collect()

    def job_of(row) -> Job:
        refused = row["resolution"] if row["resolved_batch_id"] is None else None if row["trainable"] else row["reason"]
        return Job(row["job_id"], row["resolved_batch_id"], row["dataset_version"], job_type=row["job_type"], refused=refused)

    run_jobs(spark, tables_dir, root, [job_of(row) for row in asked], at_once)
    ids = still_open.select("job_id")
    if not asked:
        return spark.createDataFrame([], RESULT_SCHEMA).withColumnRenamed("status", "model_status")
    _keep_job_table(spark, root)
    statuses = update_registry(spark, root, lambda: _registry(spark, tables_dir, root)).select("model_version", F.col("status").alias("model_status"))
    return results(spark, root).read().drop("status").join(ids, "job_id", "left_semi").join(statuses, "model_version", "left").select(
        "job_id", "batch_id", "job_status", "error_message", "model_version", "primary_metric", "model_status")


def _summary() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("is_validation")).alias("train_rows"),
        F.count_if(F.col("is_validation")).alias("validation_rows"),
        F.avg("label").alias("raw_positive_rate"),
        F.avg(F.when(~F.col("is_validation"), F.col("label"))).alias("train_positive_rate"),
        F.avg(F.when(F.col("is_validation"), F.col("label"))).alias("validation_positive_rate"),
    ]


def run_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The run table of a training run: parameters, dataset summary, features, tags and metrics."""
    root = root or new_run_dir(spark, "training")
    train_and_register(spark, tables_dir, root=root)
    return read_log(spark, f"{root}/run_log", RUN_LOG_SCHEMA)


def retrain_if_drifted(spark: SparkSession, tables_dir: str, reference_batch_id: int | None = None,
                       current_batch_id: int | None = None, dataset_version: str | None = None,
                       notes: str | None = None, root: str | None = None) -> DataFrame:
    """Check a current batch against a reference batch; when degraded, retrain on it and register.

    Defaults: the smallest catalogued batch as reference, the newest other batch as current.
    """
    from ledgerloop.operators import drift
    from ledgerloop.plans.monitoring import documents, save_documents

    root = root or new_run_dir(spark, "retraining")
    batches = read_batches(spark, tables_dir)
    ref = int(batches.agg(F.min("id")).first()[0]) if reference_batch_id is None else int(reference_batch_id)
    if current_batch_id is None:
        row = batches.where(F.col("id") != ref).orderBy(F.col("created_at").desc(), F.col("id").desc()).first()
        if row is None:
            raise LookupError("no batch other than the reference")
        current_batch_id = int(row["id"])
    cur = int(current_batch_id)
    if cur == ref:
        raise ValueError("reference and current batch must differ")
    known = {r["id"] for r in batches.where(F.col("id").isin([ref, cur])).select("id").collect()}
    if known != {ref, cur}:
        raise LookupError(f"batch ids not in the catalog: {sorted({ref, cur} - known)}")
    features = feature_frame(read_txns(spark, tables_dir).where(F.col("batch_id").isin([ref, cur])))
    pairs = spark.createDataFrame([(cur, ref)], "batch_id long, reference_batch_id long")
    verdict = drift.DriftRun(features, pairs=pairs, n_pairs=1).verdict().first()
    version = dataset_version or batches.where(F.col("id") == ref).first()["dataset_version"]
    result = spark.createDataFrame([(ref, cur, version, verdict["current_rows_count"], verdict["reference_positive_rate"],
                                     verdict["current_positive_rate"], verdict["positive_rate_delta"], 0.2, 0.05,
                                     verdict["max_feature_psi"], verdict["degraded"], verdict["feature_results"])],
                                   "reference_batch_id long, current_batch_id long, dataset_version string, "
                                   "current_rows_count long, reference_positive_rate double, current_positive_rate double, "
                                   "positive_rate_delta double, psi_threshold double, positive_rate_threshold double, "
                                   "max_feature_psi double, degraded boolean, feature_results array<struct<feature_name:string,psi:double,"
                                   "reference_mean:double,current_mean:double,mean_delta:double>>")
    from ledgerloop.plans.monitoring import build_profiles

    save_documents(documents(result, build_profiles(features.where(F.col("batch_id") == ref), batches, 1)), root)
    triggered = bool(verdict["degraded"])
    new = (None, None, None)
    if triggered:
        out = train_and_register(spark, tables_dir, batch_id=cur, notes=notes, job_type="retraining", root=root).first()
        if out["job_status"] == "completed":
            new = (out["model_version"], out["primary_metric"], out["status"])
    return spark.createDataFrame(
        [(cur, triggered, "drift_threshold_exceeded" if triggered else "drift_threshold_not_exceeded",
          verdict["max_feature_psi"], verdict["positive_rate_delta"], *new)],
        "current_batch_id long, triggered boolean, reason string, max_feature_psi double, "
        "positive_rate_delta double, new_model_version string, new_primary_metric double, new_status string",
    )


def request_features(checked: DataFrame) -> DataFrame:
    """Validated request fields as the model's feature frame (balance features derived)."""
    from ledgerloop.operators.features import balance_feature_columns

    cols = {c: F.col(c).cast("double") for c in ["step", "amount", "oldbalanceOrg", "newbalanceOrig",
                                                 "oldbalanceDest", "newbalanceDest", "isFlaggedFraud"]}
    derived = balance_feature_columns(cols["amount"], cols["oldbalanceOrg"], cols["newbalanceOrig"],
                                      cols["oldbalanceDest"], cols["newbalanceDest"])
    return checked.select(
        "*", *[v.alias(f"_{k}") for k, v in cols.items()], *[v.alias(k) for k, v in derived.items()]
    ).drop(*cols.keys()).withColumnsRenamed({f"_{k}": k for k in cols}).withColumn("label", F.lit(None).cast("int"))


def score_checked_requests(spark: SparkSession, tables_dir: str, checked: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score validated requests with the champion active at each request's arrival."""
    from ledgerloop.operators.registry import champion_asof

    promos = with_promotions(read_table(spark, tables_dir, "registrations")).cache()
    with_model = champion_asof(checked, "received_at", promos, ("reg_id", "model_version", "training_batch_id"))
    with_model = cut_lineage(with_model)
    used = with_model.where("accepted AND champion_reg_id IS NOT NULL").select("champion_reg_id").distinct().collect()
    regs = {r["reg_id"]: r for r in promos.where("promoted").collect()}
    scored = None
    for u in used:
        reg = regs[u["champion_reg_id"]]
        m = train_batch(spark, tables_dir, reg["training_batch_id"], reg["hyperparameters"])
        part = tr.score(m.model, request_features(with_model.where(
            F.col("accepted") & (F.col("champion_reg_id") == reg["reg_id"])))).select(
            "request_id", "fraud_score", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    base = with_model.select("request_id", "accepted", "error", "champion_model_version", "champion_reg_id")
    if scored is None:
        scored = spark.createDataFrame([], "request_id long, fraud_score double, prediction int")
    out = base.join(scored, "request_id", "left")
    return out.selectExpr(
        "request_id", "accepted",
        "CASE WHEN NOT accepted THEN error WHEN champion_reg_id IS NULL THEN 'no_model' END AS error",
        "fraud_score", "prediction",
        "IF(accepted AND champion_reg_id IS NOT NULL, champion_model_version, NULL) AS model_version",
    )


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate scoring requests and score accepted ones with the model active at their arrival."""
    from ledgerloop.operators.operations import validate_request_bodies

    checked = validate_request_bodies(read_table(spark, tables_dir, "predict_requests"))
    return score_checked_requests(spark, tables_dir, checked)
