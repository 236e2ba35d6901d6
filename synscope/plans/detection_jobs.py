"""Classification jobs over labelled samples.

Samples come from ``sample_lines`` (LibSVM and dense text lines), each
identified by ``(file_name, line_no)``.  The split is keyed on that
identity, so train, test and holdout parts are the same on every run and
for any partitioning.  Naive Bayes is the default algorithm; the evaluation
reports all read the naive Bayes scores of the test part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.operators import classify as clf
from synscope.operators import evaluation as ev
from synscope.operators import flows as flow_ops
from synscope.operators import labels as lab
from synscope.schemas import FEATURE_COLUMNS, NUM_FEATURES, SCORED_COLUMNS
from synscope.session import new_run_dir
from synscope.sources import samples as smp
from synscope.sources.json_lines import read_line_files
from synscope.sources.tables import read_table


def _sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_lines")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid nine-feature samples of both formats."""
    return smp.labelled_samples(_sample_lines(spark, data_dir))


def _write_invalid(spark: SparkSession, lines: DataFrame, run: str) -> None:
    smp.invalid_sample_lines(lines).write.mode("overwrite").parquet(f"{run}/invalid_lines")


# ------------------------------------------------------------------ scans

def libsvm_sample_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid LibSVM lines as nine-feature vectors; invalid lines are written aside."""
    lines = _sample_lines(spark, data_dir)
    run = new_run_dir(spark, "libsvm_sample_scan")
    smp.invalid_sample_lines(lines.where(F.col("file_name").endswith(".libsvm"))).write.mode("overwrite").parquet(
        f"{run}/invalid_lines"
    )
    return smp.libsvm_samples(lines)


def dense_sample_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dense text lines as feature arrays; invalid lines are written aside."""
    lines = _sample_lines(spark, data_dir)
    run = new_run_dir(spark, "dense_sample_scan")
    smp.invalid_sample_lines(lines.where(F.col("file_name").endswith(".txt"))).write.mode("overwrite").parquet(
        f"{run}/invalid_lines"
    )
    return smp.dense_samples(lines)


def dataset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its part: train, test or holdout (70/20/10, seed 11)."""
    return clf.assign_split(samples(spark, data_dir)).select("file_name", "line_no", "label", "split")


# ------------------------------------------------------------ naive Bayes

def prepared_samples(spark: SparkSession, sample_lines: DataFrame, run: str, width: int = NUM_FEATURES) -> DataFrame:
    """Parse and split once; store the samples partitioned by part under ``run``.

    Training passes over the train part several times and scoring reads the
    test part; both read the stored table (pruned to their partition), so
    the text is parsed once.
    """
    parted = clf.assign_split(smp.labelled_samples(sample_lines, width))
    parted.write.mode("overwrite").partitionBy("split").parquet(f"{run}/samples")
    return spark.read.parquet(f"{run}/samples")


def _parts(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame, str]:
    run = new_run_dir(spark, job)
    stored = prepared_samples(spark, _sample_lines(spark, data_dir), run)
    return _part(stored, "train"), _part(stored, "test"), run


def _part(stored: DataFrame, name: str) -> DataFrame:
    return stored.where(F.col("split") == name).drop("split")


def _train_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, "train_part")[0]


def _naive_bayes(spark: SparkSession, data_dir: str) -> clf.TrainedModel:
    return clf.train_naive_bayes(_train_part(spark, data_dir))


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the train part, save it, and list its parameters."""
    model = _naive_bayes(spark, data_dir)
    model.save(f"{new_run_dir(spark, 'train_naive_bayes')}/model")
    return clf.naive_bayes_parameters(spark, model)


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes classes and their smoothed log priors."""
    return clf.class_priors(spark, _naive_bayes(spark, data_dir))


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes predictions for the test part, with labels."""
    train_rows, test_rows, _ = _parts(spark, data_dir, "score_samples")
    model = clf.train_naive_bayes(train_rows)
    return clf.score(model, test_rows).select(*SCORED_COLUMNS)


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.correct_predictions(score_samples(spark, data_dir))


def predicted_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.predicted_attacks(score_samples(spark, data_dir))


def true_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.true_positives(score_samples(spark, data_dir))


def labelled_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.labelled_attacks(score_samples(spark, data_dir))


def false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.false_positives(score_samples(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_accuracy(score_samples(spark, data_dir))


def overall_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.overall_precision(score_samples(spark, data_dir))


def detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.detection_report(score_samples(spark, data_dir))


def accuracy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_text(detection_report(spark, data_dir))


def score_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabelled probe vectors with the naive Bayes model."""
    model = _naive_bayes(spark, data_dir)
    probes = read_table(spark, data_dir, "probes")
    return clf.score(model, probes).select("probe_id", "src_ip", "prediction")


def probe_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's naive Bayes prediction beside its source's current threat class.

    ``tag_class`` is the class id of the source address's latest recognised
    tag (null when the address has none); ``agrees`` compares it with the
    prediction (null when either is missing).  Measures how often the model
    and the threat feeds say the same thing.
    """
    model = _naive_bayes(spark, data_dir)
    probes = read_table(spark, data_dir, "probes")
    scored = clf.score(model, probes).select("probe_id", "src_ip", "prediction")
    classes = lab.source_classes(read_table(spark, data_dir, "threat_tags"), read_table(spark, data_dir, "attack_classes"))
    joined = scored.join(classes, "src_ip", "left")
    return joined.select(
        "probe_id",
        "src_ip",
        "prediction",
        F.col("class_id").cast("int").alias("tag_class"),
        (F.col("prediction") == F.col("class_id").cast("double")).alias("agrees"),
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save naive Bayes, reload it, and score the test part with the copy."""
    train_rows, test_rows, run = _parts(spark, data_dir, "score_saved_model")
    clf.train_naive_bayes(train_rows).save(f"{run}/model")
    reloaded = clf.TrainedModel.load(spark, f"{run}/model")
    return clf.score(reloaded, test_rows).select(*SCORED_COLUMNS)


# ------------------------------------------------------------ linear models

def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression weights (no intercept, scaling or penalty); the model is saved."""
    model = clf.train_logistic(_train_part(spark, data_dir))
    model.save(f"{new_run_dir(spark, 'train_logistic')}/model")
    return clf.linear_weights(spark, model)


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM weights (L2 0.01, no intercept or scaling); the model is saved."""
    model = clf.train_svm(_train_part(spark, data_dir))
    model.save(f"{new_run_dir(spark, 'train_svm')}/model")
    return clf.linear_weights(spark, model)


# ------------------------------------------------------------- whole jobs

def run_detection_job(spark: SparkSession, sample_lines: DataFrame, algorithm: str, run: str) -> DataFrame:
    """Read samples, split, train ``algorithm``, score the test part and report.

    Writes ``invalid_lines/``, ``model/``, ``scored/`` and ``report/`` (and,
    for the binary linear models, ``rejected/`` with the samples whose label
    is not 0 or 1) under ``run``; returns the report row.
    """
    algo = clf.algorithm_for(algorithm)
    _write_invalid(spark, sample_lines, run)
    stored = prepared_samples(spark, sample_lines, run)
    if algo != clf.NAIVE_BAYES:
        clf.rejected_labels(stored).write.mode("overwrite").parquet(f"{run}/rejected")
        stored = clf.binary_only(stored)
    train_rows = stored.where(F.col("split") == "train").drop("split")
    test_rows = stored.where(F.col("split") == "test").drop("split")
    model = clf.train(train_rows, algo)
    model.save(f"{run}/model")
    clf.score(model, test_rows).select(*SCORED_COLUMNS).write.mode("overwrite").parquet(f"{run}/scored")
    report = ev.detection_report(spark.read.parquet(f"{run}/scored"))
    report.write.mode("overwrite").parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report")


def naive_bayes_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "naive_bayes_detection_job")
    return run_detection_job(spark, _sample_lines(spark, data_dir), "NativeBayes", run)


def logistic_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "logistic_detection_job")
    return run_detection_job(spark, _sample_lines(spark, data_dir), "LogisticRegression", run)


def svm_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "svm_detection_job")
    return run_detection_job(spark, _sample_lines(spark, data_dir), "SVM", run)


# -------------------------------------------------------- model selection

ALGORITHM_TITLES = {clf.NAIVE_BAYES: "NaiveBayes", clf.LOGISTIC: "LogisticRegression", clf.SVM: "SVM"}
SELECTION = "algorithm string, test_rows long, test_correct long, holdout_rows long, holdout_correct long, selected boolean"


def select_model(
    spark: SparkSession, sample_lines: DataFrame, run: str, algorithms: list[str] | None = None, width: int = NUM_FEATURES
) -> DataFrame:
    """Train the named algorithms (all by default), select the best on the test part and confirm it on the holdout part.

    Only samples of ``width`` features labelled 0 or 1 take part. Writes
    ``invalid_lines/``, ``other_width/`` (samples of another width), ``rejected/``
    (how many samples have which other label) and ``model/`` (the selected one)
    under ``run``. Ties go to naive Bayes, then to logistic
    regression. The holdout part is counted for every algorithm, but neither
    training nor selection sees it.
    """
    named = {clf.algorithm_for(name) for name in algorithms or ALGORITHM_TITLES.values()}
    smp.unreadable_sample_lines(sample_lines).write.mode("overwrite").parquet(f"{run}/invalid_lines")
    smp.other_width_samples(sample_lines, width).write.mode("overwrite").parquet(f"{run}/other_width")
    stored = prepared_samples(spark, sample_lines, run, width)
    clf.rejected_labels(stored).groupBy("label").count().write.mode("overwrite").parquet(f"{run}/rejected")
    stored = clf.binary_only(stored)
    models, counts = {}, {}
    for algorithm in (a for a in ALGORITHM_TITLES if a in named):
        models[algorithm] = clf.train(_part(stored, "train"), algorithm)
        scored = clf.score(models[algorithm], stored.where(F.col("split").isin("test", "holdout")))
        by_part = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
        found = {r["split"]: (r["rows"], r["correct"]) for r in by_part.collect()}
        counts[algorithm] = found.get("test", (0, 0)) + found.get("holdout", (0, 0))
    selected = max(counts, key=lambda algorithm: counts[algorithm][1])  # the first of equals
    models[selected].save(f"{run}/model")
    return spark.createDataFrame([(ALGORITHM_TITLES[a], *n, a == selected) for a, n in counts.items()], SELECTION)


def select_model_from_files(spark: SparkSession, paths: list[str], run: str, algorithms: str = "") -> DataFrame:
    """:func:`select_model` for sample files on disk, as wide as their widest sample.

    ``algorithms`` are separated by commas.
    """
    lines = read_line_files(spark, paths)
    return select_model(spark, lines, run, [a for a in algorithms.split(",") if a], smp.sample_width(lines))


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all algorithms on the test part and confirm the choice on the holdout part."""
    return select_model(spark, _sample_lines(spark, data_dir), new_run_dir(spark, "model_selection_job"))


# ------------------------------------------------- features from raw flows

def host_feature_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label per-source, per-second flow features by threat tags and flag attacking sources.

    Features come from the flow records (the classifiers' nine inputs); each
    (source, second) is labelled 1 when the source's current recognised
    threat tag is the DDoS class and 0 otherwise (other classes and untagged
    sources), so the model separates denial-of-service traffic from the rest.  Naive Bayes is
    trained on the train part of the keyed split, every second is scored
    (written to ``scores/`` in the run folder), and the result has one row
    per source: its tag class, scored seconds, seconds predicted as the
    attack class, and ``flagged`` when most of its seconds are predicted as
    attacks (a single noisy second does not flag a source).
    """
    flows = read_table(spark, data_dir, "flow_records")
    tags = read_table(spark, data_dir, "threat_tags")
    classes = read_table(spark, data_dir, "attack_classes")
    feats = flow_ops.host_second_features(flows)
    cls = lab.source_classes(tags, classes)
    labelled = feats.join(cls, "src_ip", "left").select(
        F.col("src_ip").alias("file_name"),
        F.col("timestamp").alias("line_no"),
        F.when(F.col("class_id") == int(lab.ATTACK_LABEL), lab.ATTACK_LABEL).otherwise(lab.BENIGN_LABEL).alias("label"),
        F.col("class_id").cast("int").alias("tag_class"),
        F.array(*FEATURE_COLUMNS).alias("features"),
    )
    run = new_run_dir(spark, "host_feature_detection")
    labelled.write.mode("overwrite").parquet(f"{run}/labelled")
    stored = clf.assign_split(spark.read.parquet(f"{run}/labelled"))
    model = clf.train_naive_bayes(stored.where(F.col("split") == "train"))
    model.save(f"{run}/model")
    scores = clf.score(model, stored).select(
        F.col("file_name").alias("src_ip"),
        F.col("line_no").alias("timestamp"),
        "tag_class",
        "label",
        "split",
        "prediction",
    )
    scores.write.mode("overwrite").parquet(f"{run}/scores")
    per_source = spark.read.parquet(f"{run}/scores").groupBy("src_ip").agg(
        F.max("tag_class").alias("tag_class"),
        F.count(F.lit(1)).alias("seconds"),
        F.count_if(F.col("prediction") == lab.ATTACK_LABEL).alias("attack_seconds"),
    )
    return per_source.withColumn("flagged", F.col("attack_seconds") * 2 > F.col("seconds"))


# ----------------------------------------------------------- reference SQL
#
# DuckDB statements over the same tables that state what the naive Bayes
# reports return: parse the sample lines, split by key, fit by the closed
# formulas and score by argmax (ties to the smallest label).

_N = smp.NUMBER
_PLAIN_LINE = rf"{_N}, *{_N}( +{_N})*"
_BRACKETED_LINE = rf"\( *{_N} *, *\[ *{_N}( *, *{_N})* *\] *\)"
_FEATURES_SQL = ", ".join(
    f"coalesce(TRY_CAST(regexp_extract(t, ' 0*{j}:({_N})', 1) AS DOUBLE), 0)" for j in range(1, 10)
)

SAMPLES_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, trim(line, ' ') AS t FROM sample_lines
), libsvm AS (
  SELECT file_name, line_no, CAST(regexp_extract(t, '^({_N})', 1) AS DOUBLE) AS label, [{_FEATURES_SQL}] AS features
  FROM lines
  WHERE ends_with(file_name, '.libsvm') AND t <> '' AND NOT starts_with(t, '#')
    AND regexp_full_match(t, '{smp.libsvm_line_pattern(9)[1:-1]}')
), dense AS (
  SELECT file_name, line_no,
         CAST(trim(CASE WHEN starts_with(t, '(') THEN regexp_extract(t, '^\\(([^,]*),', 1)
                        ELSE split_part(t, ',', 1) END) AS DOUBLE) AS label,
         list_transform(CASE WHEN starts_with(t, '(') THEN string_split(regexp_extract(t, '\\[(.*)\\]', 1), ',')
                             ELSE string_split_regex(trim(regexp_extract(t, '^[^,]*,(.*)$', 1)), ' +') END,
                        lambda x: CAST(trim(x) AS DOUBLE)) AS features
  FROM lines
  WHERE ends_with(file_name, '.txt') AND t <> '' AND NOT starts_with(t, '#')
    AND (regexp_full_match(t, '{_PLAIN_LINE}') OR regexp_full_match(t, '{_BRACKETED_LINE}'))
)
SELECT * FROM libsvm UNION ALL SELECT * FROM dense
"""

LIBSVM_SAMPLE_SCAN_SQL = f"SELECT * FROM ({SAMPLES_SQL}) WHERE ends_with(file_name, '.libsvm')"

DENSE_SAMPLE_SCAN_SQL = f"SELECT * FROM ({SAMPLES_SQL}) WHERE ends_with(file_name, '.txt')"

DATASET_SPLIT_SQL = f"""
SELECT file_name, line_no, label,
       CASE WHEN substr(md5('11:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 4) < 'b333' THEN 'train'
            WHEN substr(md5('11:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 4) < 'e666' THEN 'test'
            ELSE 'holdout' END AS split
FROM ({SAMPLES_SQL}) WHERE len(features) = 9
"""

_SPLIT_FEATURES_SQL = f"""
SELECT s.*, d.split FROM ({SAMPLES_SQL}) s JOIN ({DATASET_SPLIT_SQL}) d USING (file_name, line_no)
"""

CLASS_PRIORS_SQL = f"""
WITH tr AS (SELECT * FROM ({_SPLIT_FEATURES_SQL}) WHERE split = 'train'),
     n AS (SELECT count(*) AS big_n, count(DISTINCT label) AS c FROM tr)
SELECT label, ln((count(*) + 1) / (max(big_n) + max(c))) AS log_prior
FROM tr CROSS JOIN n GROUP BY label
"""

TRAIN_NAIVE_BAYES_SQL = f"""
WITH tr AS (SELECT * FROM ({_SPLIT_FEATURES_SQL}) WHERE split = 'train'),
     cells AS (SELECT label, j AS feature, sum(features[j]) AS s
               FROM tr CROSS JOIN range(1, 10) r(j) GROUP BY label, j),
     tot AS (SELECT label, sum(s) AS total FROM cells GROUP BY label)
SELECT c.label, CAST(c.feature AS INTEGER) AS feature, p.log_prior, ln((c.s + 1) / (t.total + 9)) AS theta
FROM cells c JOIN tot t USING (label) JOIN ({CLASS_PRIORS_SQL}) p USING (label)
"""

SCORE_SAMPLES_SQL = f"""
WITH te AS (SELECT * FROM ({_SPLIT_FEATURES_SQL}) WHERE split = 'test'),
     model AS ({TRAIN_NAIVE_BAYES_SQL}),
     scores AS (
       SELECT te.file_name, te.line_no, te.label AS y, m.label AS c,
              max(m.log_prior) + sum(te.features[m.feature] * m.theta) AS score
       FROM te CROSS JOIN model m GROUP BY te.file_name, te.line_no, te.label, m.label)
SELECT file_name, line_no, y AS label, c AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY score DESC, c ASC) AS rn FROM scores)
WHERE rn = 1
"""

CORRECT_PREDICTIONS_SQL = f"SELECT * FROM ({SCORE_SAMPLES_SQL}) WHERE prediction = label"
PREDICTED_ATTACKS_SQL = f"SELECT * FROM ({SCORE_SAMPLES_SQL}) WHERE prediction = 1"
TRUE_POSITIVES_SQL = f"SELECT * FROM ({SCORE_SAMPLES_SQL}) WHERE prediction = 1 AND label = 1"
LABELLED_ATTACKS_SQL = f"SELECT * FROM ({SCORE_SAMPLES_SQL}) WHERE label = 1"
FALSE_POSITIVES_SQL = f"SELECT * FROM ({SCORE_SAMPLES_SQL}) WHERE prediction = 1 AND label = 0"

PREDICTION_ACCURACY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy_pct
FROM ({SCORE_SAMPLES_SQL})
"""

OVERALL_PRECISION_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS overall_precision
FROM ({SCORE_SAMPLES_SQL})
"""

DETECTION_REPORT_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(*) FILTER (WHERE prediction <> label)) / count(*) END
         AS accuracy_pct,
       count(*) AS total,
       count(*) FILTER (WHERE label = 1) AS labelled,
       count(*) FILTER (WHERE prediction = 1) AS predicted,
       count(*) FILTER (WHERE prediction = 1 AND label = 1) AS true_pos,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS false_pos,
       count(*) FILTER (WHERE prediction <> label) AS errors
FROM ({SCORE_SAMPLES_SQL})
"""

ACCURACY_TEXT_SQL = f"""
SELECT accuracy_pct,
       CAST(CAST(round(CAST(accuracy_pct AS DECIMAL(38, 10)), 4) AS DECIMAL(38, 4)) AS VARCHAR) || '%' AS accuracy_text
FROM ({DETECTION_REPORT_SQL})
"""

SCORE_PROBES_SQL = f"""
WITH model AS ({TRAIN_NAIVE_BAYES_SQL}),
     ok AS (SELECT * FROM probes
            WHERE features IS NOT NULL AND len(features) = 9
              AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND x >= 0))),
     scores AS (
       SELECT ok.probe_id, m.label AS c, max(m.log_prior) + sum(ok.features[m.feature] * m.theta) AS score
       FROM ok CROSS JOIN model m GROUP BY ok.probe_id, m.label),
     best AS (SELECT probe_id, c FROM (
       SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, c ASC) AS rn FROM scores) WHERE rn = 1)
SELECT p.probe_id, p.src_ip, best.c AS prediction FROM probes p LEFT JOIN best USING (probe_id)
"""

PROBE_TAG_AGREEMENT_SQL = f"""
WITH scored AS ({SCORE_PROBES_SQL}),
     rec AS (SELECT t.src_ip, t.tagged_at, t.tag_id, c.class_id
             FROM threat_tags t JOIN attack_classes c ON trim(t.tag, ' \t\r\n') = c.class_name),
     cls AS (SELECT src_ip, arg_max(class_id, (tagged_at, tag_id)) AS class_id FROM rec GROUP BY src_ip)
SELECT s.probe_id, s.src_ip, s.prediction, CAST(cls.class_id AS INTEGER) AS tag_class,
       s.prediction = CAST(cls.class_id AS DOUBLE) AS agrees
FROM scored s LEFT JOIN cls ON s.src_ip = cls.src_ip
"""
