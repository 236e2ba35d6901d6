"""Each report against its reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from synscope.plans import detection_jobs, flow_reports, graph_jobs, tag_jobs, traffic_jobs, word_jobs
from tests.conftest import data_dir, duck, rows_of, same_bag, sql_rows

CASES = [
    (flow_reports.port_fanout, flow_reports.PORT_FANOUT_SQL),
    (flow_reports.port_fanout_sorted, flow_reports.PORT_FANOUT_SORTED_SQL),
    (flow_reports.flow_projection, flow_reports.FLOW_PROJECTION_SQL),
    (flow_reports.flow_preview, flow_reports.FLOW_PREVIEW_SQL),
    (flow_reports.syn_flow_rates, flow_reports.SYN_FLOW_RATES_SQL),
    (flow_reports.host_second_features, flow_reports.HOST_SECOND_FEATURES_SQL),
    (flow_reports.flow_exact_dedup, flow_reports.FLOW_EXACT_DEDUP_SQL),
    (flow_reports.flow_time_consistency, flow_reports.FLOW_TIME_CONSISTENCY_SQL),
    (flow_reports.approx_top_talkers, flow_reports.APPROX_TOP_TALKERS_SQL),
    (flow_reports.host_graph_build, flow_reports.HOST_GRAPH_BUILD_SQL),
    (flow_reports.flow_schema_describe, flow_reports.FLOW_SCHEMA_DESCRIBE_SQL),
    (flow_reports.flow_dedup_upsert, flow_reports.FLOW_DEDUP_UPSERT_SQL),
    (graph_jobs.graph_build, graph_jobs.GRAPH_BUILD_SQL),
    (graph_jobs.graph_size, graph_jobs.GRAPH_SIZE_SQL),
    (graph_jobs.in_degrees, graph_jobs.IN_DEGREES_SQL),
    (graph_jobs.out_degrees, graph_jobs.OUT_DEGREES_SQL),
    (graph_jobs.degrees, graph_jobs.DEGREES_SQL),
    (graph_jobs.subgraph_by_edge, graph_jobs.SUBGRAPH_BY_EDGE_SQL),
    (graph_jobs.subgraph_by_vertex_edge, graph_jobs.SUBGRAPH_BY_VERTEX_EDGE_SQL),
    (graph_jobs.map_vertices, graph_jobs.MAP_VERTICES_SQL),
    (graph_jobs.graph_triplets, graph_jobs.GRAPH_TRIPLETS_SQL),
    (graph_jobs.aggregate_neighbours, graph_jobs.AGGREGATE_NEIGHBOURS_SQL),
    (graph_jobs.neighbour_average, graph_jobs.NEIGHBOUR_AVERAGE_SQL),
    (tag_jobs.attack_class_id, tag_jobs.ATTACK_CLASS_ID_SQL),
    (tag_jobs.threat_tag_upsert, tag_jobs.THREAT_TAG_UPSERT_SQL),
    (tag_jobs.flow_threat_labels, tag_jobs.FLOW_THREAT_LABELS_SQL),
    (word_jobs.udf_string_length, word_jobs.UDF_STRING_LENGTH_SQL),
    (word_jobs.udaf_row_count, word_jobs.UDAF_ROW_COUNT_SQL),
    (word_jobs.word_stats, word_jobs.WORD_STATS_SQL),
    (graph_jobs.pagerank, graph_jobs.PAGERANK_SQL),
    (graph_jobs.pagerank_normalized, graph_jobs.PAGERANK_NORMALIZED_SQL),
    (graph_jobs.ranks_with_names, graph_jobs.RANKS_WITH_NAMES_SQL),
    (graph_jobs.host_pagerank, graph_jobs.HOST_PAGERANK_SQL),
    (graph_jobs.call_graph_report_job, graph_jobs.CALL_GRAPH_REPORT_SQL),
    (detection_jobs.libsvm_sample_scan, detection_jobs.LIBSVM_SAMPLE_SCAN_SQL),
    (detection_jobs.dataset_split, detection_jobs.DATASET_SPLIT_SQL),
    (detection_jobs.class_priors, detection_jobs.CLASS_PRIORS_SQL),
    (detection_jobs.train_naive_bayes, detection_jobs.TRAIN_NAIVE_BAYES_SQL),
    (detection_jobs.score_samples, detection_jobs.SCORE_SAMPLES_SQL),
    (detection_jobs.false_positives, detection_jobs.FALSE_POSITIVES_SQL),
    (detection_jobs.detection_report, detection_jobs.DETECTION_REPORT_SQL),
    (detection_jobs.accuracy_text, detection_jobs.ACCURACY_TEXT_SQL),
    (detection_jobs.score_probes, detection_jobs.SCORE_PROBES_SQL),
    (detection_jobs.probe_tag_agreement, detection_jobs.PROBE_TAG_AGREEMENT_SQL),
    (traffic_jobs.syn_incident_job, traffic_jobs.SYN_INCIDENTS_SQL),
    (traffic_jobs.attack_campaigns, traffic_jobs.ATTACK_CAMPAIGNS_SQL),
    (traffic_jobs.target_baseline_deviation, traffic_jobs.TARGET_BASELINE_DEVIATION_SQL),
    (traffic_jobs.flow_late_arrivals, traffic_jobs.FLOW_LATE_ARRIVALS_SQL),
]

ORDERED = {flow_reports.port_fanout_sorted, flow_reports.flow_preview, flow_reports.flow_schema_describe}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = data_dir(folder)
    got = rows_of(query(spark, d))
    expected = sql_rows(duck(d), sql)
    assert len(got) == len(expected)
    if query in ORDERED:
        assert got == expected
    else:
        assert same_bag(got, expected)


def test_dense_lines_match_reference_sql(spark):
    import duckdb
    import pandas as pd

    from synscope.sources import samples as smp

    # Made-up dense sample lines in both forms, with comments, blanks and bad lines.
    texts = ["1,2 3 4 5 6 7 8 9 10", "(0,[1.5,2,3,4,5,6,7,8,9])", "# c", "", "1,", "0, 5 6", "(1,[a])", "  2,1 1 1  "]
    pdf = pd.DataFrame({"file_name": "d.txt", "line_no": range(1, len(texts) + 1), "line": texts})
    lines = spark.createDataFrame(pdf)
    got = sorted((r.line_no, r.label, tuple(r.features)) for r in smp.dense_samples(lines).collect())
    con = duckdb.connect()
    con.register("sample_lines", pdf)
    exp = sorted((r[1], r[2], tuple(r[3])) for r in con.execute(detection_jobs.DENSE_SAMPLE_SCAN_SQL).fetchall())
    assert got == exp and len(got) == 4
