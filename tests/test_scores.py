import pytest

from tessera.plans import scores as P
from tessera.plans import text_reports as TR
from tests.oracle import assert_same

CASES = [
    (P.misclassified_rows, P.MISCLASSIFIED_ROWS_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (P.scoring_run_comparison, P.SCORING_RUN_COMPARISON_SQL),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.cross_entropy, P.CROSS_ENTROPY_SQL),
    (P.batch_mean_accuracy, P.BATCH_MEAN_ACCURACY_SQL),
    (P.top_k_labels, P.TOP_K_LABELS_SQL),
    (P.describe_tags, P.DESCRIBE_TAGS_SQL),
    (P.majority_vote, P.MAJORITY_VOTE_SQL),
    (P.vote_shares, P.VOTE_SHARES_SQL),
    (P.softmax_scores, P.SOFTMAX_SCORES_SQL),
    (P.one_hot_labels, P.ONE_HOT_LABELS_SQL),
    (P.value_histogram, P.VALUE_HISTOGRAM_SQL),
    (P.batch_labelling, P.BATCH_LABELLING_SQL),
    (TR.unpaired_values, TR.UNPAIRED_VALUES_SQL),
    (TR.word_length_report, TR.WORD_LENGTH_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
