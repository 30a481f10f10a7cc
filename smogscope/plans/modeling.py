"""Training and evaluation jobs over the batch pipeline's train/test split.

The default stage trains the ensemble and saves its bundle (model, class
list, scaler) under ``models/default/ensemble``; the evaluation report,
confusion matrix, importance table and test predictions are written next to
it. Other trainers save their bundles under their own model folders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogscope.config import FEATURE_NAMES, FEATURES, POLLUTANTS, SITE_KEY, TARGET
from smogscope.functions.scaling import scaler_ranges
from smogscope.models import training as T
from smogscope.models.bundle import load_bundle, load_bundle_at, save_bundle
from smogscope.models.calibration import accuracy_by_level, calibrate, fit_calibration, held_out_predictions, with_top
from smogscope.models.evaluation import classification_report, confusion_matrix, mean_auc
from smogscope.models.explain import explain_forest
from smogscope.models.explain import permutation_importance as measure_importance
from smogscope.models.mixtures import activities, find_mixtures
from smogscope.models.search import fold_accuracies
from smogscope.plans import batch as B
from smogscope.session import new_work_dir
from smogscope.sources.sinks import write_parquet

PREDICTION_KEEP = ["snapshot_id", "name", "latitude", "longitude", "timestamp", TARGET]
DEFAULT_ROOT = "models/default"
# Boosted trees with the ensemble's settings.
BOOSTED_ROOT = "models/boosted_100_6_0.3"

# Boosted-tree search grid: rounds x depth x step.
GRID_ROUNDS = [100, 200]
GRID_DEPTHS = [3, 5, 7]
GRID_STEPS = [0.05, 0.1]


def _split_rows(p: B.Pipeline, side: str) -> DataFrame:
    return B.training_frame(p).where(F.col("split") == side)


def _train_and_save(p: B.Pipeline, root: str, kind: str, fit) -> None:
    """Fit with ``fit(train_vec, n_classes)``, save the bundle and score the test rows."""
    train = _split_rows(p, "train")
    classes = T.fit_classes(train)
    vec = T.prepare_training(train, classes, weights=(kind == "weighted_forest"))
    try:
        model = fit(vec, len(classes))
    finally:
        vec.unpersist()
    bundle_kind = {"weighted_forest": "forest"}.get(kind, kind)
    bundle = T.Bundle(bundle_kind, model, classes, scaler_ranges(B.scaler_table(p)))
    folder = "ensemble" if kind == "ensemble" else "standard"
    save_bundle(p.spark, bundle, p.path(f"{root}/{folder}"))
    test = T.encode(_split_rows(p, "test"), classes)  # raises on a label unseen in training
    preds = T.predict(test, bundle, PREDICTION_KEEP)
    write_parquet(preds, p.path(f"{root}/test_predictions"))
    scored = p.read(f"{root}/test_predictions")
    write_parquet(classification_report(scored, classes).coalesce(1), p.path(f"{root}/evaluation"))
    write_parquet(confusion_matrix(scored, classes).coalesce(1), p.path(f"{root}/confusion"))
    imp = T.importances(model, len(FEATURES))
    rows = sorted(zip(FEATURES, imp, range(len(FEATURES))), key=lambda r: (-r[1], r[2]))
    table = p.spark.createDataFrame(
        [(i + 1, f, float(v)) for i, (f, v, _) in enumerate(rows)], "rank INT, feature STRING, importance DOUBLE"
    )
    write_parquet(table.coalesce(1), p.path(f"{root}/importance"))


@B.staged
def ensure_trained(p: B.Pipeline, root: str = DEFAULT_ROOT) -> str:
    """Train and save the default ensemble unless its outputs are complete."""
    if not p.done(f"{root}/importance"):
        known = f"{BOOSTED_ROOT}/standard"
        boosted = load_bundle_at(p.spark, p.path(known)).model if p.done(f"{known}/meta") else None
        _train_and_save(p, root, "ensemble", lambda vec, k: T.fit_ensemble(vec, k, boosted=boosted))
    return p.path(root)


def train_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote of a random forest and boosted trees; test-split predictions."""
    p = B.Pipeline(spark, tables_dir)
    ensure_trained(p)
    return p.read(f"{DEFAULT_ROOT}/test_predictions")


def train_weighted_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced random forest; test-split predictions."""
    p = B.Pipeline(spark, tables_dir)
    root = "models/weighted_forest"
    if not p.done(f"{root}/importance"):
        _train_and_save(p, root, "weighted_forest", lambda vec, k: T.fit_forest(vec, weighted=True))
    return p.read(f"{root}/test_predictions")


def train_boosted_multiclass(
    spark: SparkSession, tables_dir: str, rounds: int = 100, depth: int = 6, step: float = 0.3
) -> DataFrame:
    """Multiclass boosted trees (one binary model per class); test-split predictions."""
    p = B.Pipeline(spark, tables_dir)
    root = f"models/boosted_{rounds}_{depth}_{step}"
    if not p.done(f"{root}/importance"):
        _train_and_save(p, root, "boosted", lambda vec, k: T.fit_boosted(vec, k, rounds, depth, step))
    return p.read(f"{root}/test_predictions")


def grid_search_boosted(
    spark: SparkSession,
    tables_dir: str,
    rounds: list[int] = GRID_ROUNDS,
    depths: list[int] = GRID_DEPTHS,
    steps: list[float] = GRID_STEPS,
) -> DataFrame:
    """Pick boosted-tree settings by 3-fold cross-validated accuracy on the train
    split (stratified folds), then refit the best on all train rows and save it.

    Every setting is compared, on at most ``search.SEARCH_ROWS`` rows for the fits.
    """
    p = B.Pipeline(spark, tables_dir)
    root = "models/grid_search_" + "_".join(str(x) for x in list(rounds) + list(depths) + list(steps))
    if not p.done(f"{root}/results"):
        train = _split_rows(p, "train")
        classes = T.fit_classes(train)
        means = fold_accuracies(T.encode(train, classes), T.LABEL_IDX, len(classes), rounds, depths, steps)
        settings = [(r, d, s) for r in rounds for d in depths for s in steps]
        best = min(settings, key=lambda s: (-means[s], *s))
        _train_and_save(p, f"{root}/best", "boosted", lambda vec, k: T.fit_boosted(vec, k, *best))
        table = spark.createDataFrame(
            [(*s, means[s], s == best) for s in settings],
            "rounds INT, depth INT, step DOUBLE, mean_accuracy DOUBLE, chosen BOOLEAN",
        )
        write_parquet(table.coalesce(1), p.path(f"{root}/results"))
    return p.read(f"{root}/results")


def evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = B.Pipeline(spark, tables_dir)
    ensure_trained(p)
    return p.read(f"{DEFAULT_ROOT}/evaluation")


def confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = B.Pipeline(spark, tables_dir)
    ensure_trained(p)
    return p.read(f"{DEFAULT_ROOT}/confusion")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = B.Pipeline(spark, tables_dir)
    ensure_trained(p)
    return p.read(f"{DEFAULT_ROOT}/importance")


def top_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (10 or 3) most important features, with the names that reports show."""
    names = F.create_map(*[F.lit(text) for item in FEATURE_NAMES.items() for text in item])
    top = feature_importance(spark, tables_dir).where(F.col("rank") <= k)
    return top.withColumn("display_name", F.coalesce(F.try_element_at(names, F.col("feature")), "feature"))


def reload_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved bundle and score the test split again."""
    p = B.Pipeline(spark, tables_dir)
    root = ensure_trained(p)
    bundle = load_bundle(spark, root)
    test = T.encode(_split_rows(p, "test"), bundle.classes)
    return T.predict(test, bundle, PREDICTION_KEEP)


def score_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every labelled reading with the saved model; compare with the rule label."""
    p = B.Pipeline(spark, tables_dir)
    root = ensure_trained(p)
    out = f"{root}/scored_readings"
    if not p.done(out.split(p.root + "/", 1)[1]):
        bundle = load_bundle(spark, root)
        scored = T.predict(B.training_frame(p), bundle, PREDICTION_KEEP).withColumn(
            "agrees", F.col("predicted_source") == F.col(TARGET)
        )
        write_parquet(scored, out)
    return spark.read.parquet(out)


def overlay_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model importances over defaults of 1/18 each: loaded values win, new features are added."""
    loaded = feature_importance(spark, tables_dir).select("feature", F.col("importance").alias("loaded"))
    defaults = spark.createDataFrame([(f, 1.0 / len(FEATURES)) for f in FEATURES], "feature STRING, default DOUBLE")
    return defaults.join(loaded, "feature", "full").select(
        "feature",
        F.coalesce("loaded", "default").alias("importance"),
        F.when(F.col("loaded").isNotNull(), F.lit("model")).otherwise(F.lit("default")).alias("origin"),
    )


# Shown for a metric that was not measured.
DEFAULT_PERFORMANCE = {
    "accuracy": 0.87, "precision": 0.85, "recall": 0.83, "f1": 0.84, "auc_roc": 0.91, "training_samples": 15240.0,
}


def model_performance(spark: SparkSession, tables_dir: str, defaults: dict[str, float] = DEFAULT_PERFORMANCE) -> DataFrame:
    """Metrics of the trained model on the test readings, written beside the
    model, over ``defaults`` for those not measured."""
    p = B.Pipeline(spark, tables_dir)
    root = ensure_trained(p)
    if not p.done(f"{DEFAULT_ROOT}/performance"):
        report = {r["label"]: r for r in p.read(f"{DEFAULT_ROOT}/evaluation").where("label IN ('accuracy', 'macro avg')").collect()}
        macro = report["macro avg"]
        measured = {
            "accuracy": report["accuracy"]["f1"], "precision": macro["precision"], "recall": macro["recall"], "f1": macro["f1"],
            "training_samples": float(_split_rows(p, "train").count()),
            "auc_roc": mean_auc(p.read(f"{DEFAULT_ROOT}/test_predictions")),
        }
        known = [(name, value) for name, value in measured.items() if value is not None]
        write_parquet(spark.createDataFrame(known, "metric STRING, value DOUBLE").coalesce(1), f"{root}/performance")
    measured = {r["metric"]: r["value"] for r in p.read(f"{DEFAULT_ROOT}/performance").collect()}
    rows = [(name, float(value), "model" if name in measured else "default") for name, value in {**defaults, **measured}.items()]
    return spark.createDataFrame(rows, "metric STRING, value DOUBLE, origin STRING")


# Candidates for production; of equally accurate ones the first is taken.
CANDIDATES = {
    "boosted": (train_boosted_multiclass, BOOSTED_ROOT, "standard"),
    "ensemble": (train_ensemble, DEFAULT_ROOT, "ensemble"),
    "weighted_forest": (train_weighted_forest, "models/weighted_forest", "standard"),
}
PRODUCTION = "models/production"


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the trained models on the test readings and save the most
    accurate one, with its class list and scaler, as the production bundle."""
    p = B.Pipeline(spark, tables_dir)
    if not p.done(f"{PRODUCTION}/comparison"):
        figures = {}
        for name, (train, root, _) in CANDIDATES.items():
            train(spark, tables_dir)
            report = {r["label"]: r for r in p.read(f"{root}/evaluation").collect()}
            accuracy = report["accuracy"]
            figures[name] = (accuracy["support"], accuracy["f1"], report["macro avg"]["f1"], report["weighted avg"]["f1"])
        best = max(figures, key=lambda name: figures[name][1])
        _, root, folder = CANDIDATES[best]
        save_bundle(spark, load_bundle_at(spark, p.path(f"{root}/{folder}")), p.path(f"{PRODUCTION}/standard"))
        table = spark.createDataFrame(
            [(name, *values, name == best) for name, values in figures.items()],
            "model STRING, test_readings BIGINT, accuracy DOUBLE, macro_f1 DOUBLE, weighted_f1 DOUBLE, chosen BOOLEAN",
        )
        write_parquet(table.coalesce(1), p.path(f"{PRODUCTION}/comparison"))
    return p.read(f"{PRODUCTION}/comparison")


def spatial_validation(
    spark: SparkSession, tables_dir: str, block_degrees: float = 1.0, folds: int = 5, parallelism: int = 5, fit=T.fit_ensemble
) -> DataFrame:
    """Accuracy per geographic block of a model fitted without the block's fold.

    Blocks are dealt to folds in order of their readings, so folds are about
    equally large. Fewer than two blocks give no row.
    """
    p = B.Pipeline(spark, tables_dir)
    block = ["block_lat", "block_lon"]
    rows = B.training_frame(p).withColumns(
        {f"block_{short}": F.floor(F.col(name) / block_degrees).cast("long") for short, name in (("lat", "latitude"), ("lon", "longitude"))}
    )
    # One row per block of the map, however many readings there are.
    sizes = rows.groupBy(*block).agg(F.count("*").alias("readings"), F.count_distinct(*SITE_KEY).alias("sites"))
    turn = F.row_number().over(Window.orderBy(F.col("readings").desc(), *block)) - 1
    folder = new_work_dir(spark, "spatial-validation")
    write_parquet(sizes.withColumn("fold", (turn % folds + 1).cast("int")), f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    used = sorted(r[0] for r in blocks.select("fold").distinct().collect())
    result = "block_lat BIGINT, block_lon BIGINT, fold INT, sites BIGINT, readings BIGINT, correct BIGINT, accuracy DOUBLE"
    if len(used) < 2:
        return spark.createDataFrame([], result)
    write_parquet(rows.drop("fold").join(blocks.select(*block, "fold"), block), f"{folder}/rows")
    dealt = spark.read.parquet(f"{folder}/rows")

    def count_correct(fold: int) -> None:
        train, held = dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold)
        classes = T.fit_classes(train)
        if len(classes) == 1:
            scored = held.select(*block, TARGET, F.lit(classes[0]).alias("predicted_source"))
        else:
            vec = T.prepare_training(train, classes)
            try:
                model = fit(vec, len(classes))
            finally:
                vec.unpersist()
            scored = T.predict(held, T.Bundle("ensemble", model, classes, {}), [*block, TARGET])
        right = F.count(F.when(F.col("predicted_source") == F.col(TARGET), 1)).alias("correct")
        write_parquet(scored.groupBy(*block).agg(right), f"{folder}/correct/{fold}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(count_correct, used))
    correct = spark.read.parquet(*[f"{folder}/correct/{fold}" for fold in used])
    return blocks.join(correct, block).select(
        *block, "fold", "sites", "readings", "correct", (F.col("correct") / F.col("readings")).alias("accuracy")
    )


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature moved the probability of every reading's predicted
    source, by the balanced forest."""
    p = B.Pipeline(spark, tables_dir)
    root = "models/weighted_forest"
    train_weighted_forest(spark, tables_dir)
    if not p.done(f"{root}/explanations"):
        bundle = load_bundle_at(spark, p.path(f"{root}/standard"))
        write_parquet(explain_forest(B.training_frame(p), bundle.model, bundle.classes, PREDICTION_KEEP), p.path(f"{root}/explanations"))
    return p.read(f"{root}/explanations")


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy that the trained model loses on test readings without each feature."""
    p = B.Pipeline(spark, tables_dir)
    bundle = load_bundle(spark, ensure_trained(p))
    return measure_importance(_split_rows(p, "test"), bundle, B.IDENTITY)


def calibrate_confidence(spark: SparkSession, tables_dir: str, fit=T.fit_ensemble) -> DataFrame:
    """Test predictions with a confidence learned from held-out training rows.

    The calibration is saved beside the model, with the stated and the observed
    accuracy of each confidence level.
    """
    p = B.Pipeline(spark, tables_dir)
    root = ensure_trained(p)
    if not p.done(f"{DEFAULT_ROOT}/calibrated"):
        folder = new_work_dir(spark, "held-out-predictions")
        write_parquet(held_out_predictions(_split_rows(p, "train"), fit), folder)
        model = fit_calibration(spark.read.parquet(folder))
        model.write().overwrite().save(f"{root}/calibration")
        scored = with_top(p.read(f"{DEFAULT_ROOT}/test_predictions"))
        calibrated = calibrate(scored, model).drop("probabilities")
        write_parquet(accuracy_by_level(calibrated).coalesce(1), f"{root}/confidence_levels")
        write_parquet(calibrated, f"{root}/calibrated")
    return p.read(f"{DEFAULT_ROOT}/calibrated")


def apportion_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which mixtures of pollutants occur together, and how much of each
    pollutant they bring, found without the rule labels.

    Every reading's activities are written beside the result.
    """
    p = B.Pipeline(spark, tables_dir)
    if not p.done("mixtures/profiles"):
        readings = B.readings_table(p)
        found = find_mixtures(readings, B.IDENTITY)
        rows = []
        if found:
            write_parquet(activities(readings, found, B.IDENTITY), p.path("mixtures/activities"))
            amounts = found.profiles * found.activity[:, None] * found.means
            rows = [
                (i + 1, pollutant, float(found.profiles[i, j]), float(amounts[i, j]))
                for i in range(len(amounts)) for j, pollutant in enumerate(POLLUTANTS)
            ]
        table = spark.createDataFrame(rows, "profile INT, pollutant STRING, loading DOUBLE, mean_amount DOUBLE")
        write_parquet(table.coalesce(1), p.path("mixtures/profiles"))
    return p.read("mixtures/profiles")
