"""Tests of catalog queries against SQL or brute-force references on sample and edge-case data."""

import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from pairomics.plans import sql
from pairomics.plans.catalog import QUERIES
from pairomics.settings import DEFAULT_DESIGN as DESIGN
from pairomics.sources.tables import table_path
from pairomics.workspace import materialize
from tests import brute_force, expectations
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    get_current_plan,
    fetch_sql_records,
    collect_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield futures for selected queries, run concurrently as each mostly waits on small stages."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_current_plan(df)
        )
        return materialize(df)

    selected_tests = [
        item for item in request.session.items if "running" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name):
    return running[name].result()


def parametrize_queries(*names):
    """Parametrize a test to run on the ``result`` of each named query."""
    return pytest.mark.parametrize("name", names)


def load_profiles(data_dir, selection=None):
    """Return z-scores by study and row ID, for all rows or a ``selection`` query in rank order."""
    table = pq.read_table(table_path(data_dir, "protein_intensities"))
    records = {record["row_id"]: record for record in table.to_pylist()}
    if selection:
        ranked = sorted(
            fetch_sql_records(data_dir, selection), key=lambda row: row["rank"]
        )
        records = {row["row_id"]: records[row["row_id"]] for row in ranked}
    studies = {}
    for row_id, record in records.items():
        z = brute_force.z_scores([record[sample] for sample in DESIGN.samples])
        if z is not None:
            studies.setdefault(record["study_id"], {})[row_id] = z
    return studies


def iter_profile_matrices(data_dir, selection=None):
    for study_id, profiles in load_profiles(data_dir, selection).items():
        yield study_id, list(profiles), np.array(list(profiles.values()))


def iter_pca_projections(data_dir, selection=None):
    for study_id, _, z in iter_profile_matrices(data_dir, selection):
        scores, variance_pct = brute_force.principal_components(z)
        if variance_pct[1] >= 1e-7:
            yield study_id, len(z), scores[:, :2], variance_pct[:2].tolist()


def cohorts(data_dir):
    for study_id, _, scores, _ in iter_pca_projections(data_dir):
        yield study_id, "SEN", scores[:3].T
        yield study_id, "RES", scores[3:].T


@parametrize_queries("heatmap_linkage", "clustered_heatmap")
def test_clustered_heatmap_and_linkage(result, data_dir, name):
    labels = {
        row["row_id"]: row["row_label"]
        for row in fetch_sql_records(data_dir, "top_proteins")
    }
    heatmap_cells, linkage_rows = [], []
    for study_id, ids, z in iter_profile_matrices(data_dir, "top_proteins"):
        if len(ids) < 2:
            continue
        trees = dict(
            zip(("protein", "sample"), map(brute_force.average_linkage, (z, z.T)))
        )
        for axis, (merges, _) in trees.items():
            linkage_rows += [
                (study_id, axis, step, *merge) for step, merge in enumerate(merges)
            ]
        heatmap_cells += [
            (
                study_id,
                ids[i],
                DESIGN.heatmap_labels[j],
                labels[ids[i]],
                z[i, j],
                row_pos,
                col_pos,
            )
            for row_pos, i in enumerate(trees["protein"][1], 1)
            for col_pos, j in enumerate(trees["sample"][1], 1)
        ]
    assert_same_rows(
        collect_rows(result),
        linkage_rows if name == "heatmap_linkage" else heatmap_cells,
    )


@pytest.mark.parametrize(
    ("name", "selection"),
    [("sample_pca", None), ("significant_pca", "significant_proteins")],
)
def test_pca_sample_scores(result, data_dir, name, selection):
    expected = [
        (
            study_id,
            label,
            cohort,
            *([n_proteins] if selection else []),
            *point,
            *variance_pct,
        )
        for study_id, n_proteins, scores, variance_pct in iter_pca_projections(
            data_dir, selection
        )
        for label, cohort, point in zip(
            DESIGN.sample_labels, DESIGN.cohorts, scores.tolist()
        )
    ]
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries("pca_variance")
def test_pca_variance(result, data_dir):
    expected = []
    for study_id, ids, z in iter_profile_matrices(data_dir):
        variance_pct = brute_force.principal_components(z)[1].tolist()
        for n in range(1, 6):
            expected.append(
                (study_id, n, len(ids), variance_pct[n - 1], sum(variance_pct[:n]))
            )
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries("cohort_trend")
def test_cohort_trend(result, data_dir):
    expected = []
    for study_id, cohort, (x, y) in cohorts(data_dir):
        coefficients = np.polyfit(x, y, 1) if np.ptp(x) >= 1e-9 else (None, None)
        expected.append((study_id, cohort, *coefficients, x.min() - 1, x.max() + 1))
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries("cohort_ellipse")
def test_cohort_ellipse(result, data_dir):
    expected = []
    for study_id, cohort, points in cohorts(data_dir):
        eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points))
        height, width = 3 * np.sqrt(eigenvalues.clip(min=0))
        angle = (
            90
            - (90 - np.degrees(np.arctan2(eigenvectors[1, 1], eigenvectors[0, 1])))
            % 180
        )
        angle = angle if np.ptp(eigenvalues) >= 1e-9 else 0.0
        expected.append((study_id, cohort, *points.mean(axis=1), width, height, angle))
    assert_same_rows(collect_rows(result), expected, absolute=1e-5)


@parametrize_queries("approx_intensity_quantiles")
def test_approx_intensity_quantiles(result, data_dir):
    records = fetch_sql_records(data_dir, "finite_intensities")
    values_by_sample = brute_force.group_by_key(
        ((record["study_id"], name), record[name])
        for record in records
        for name in DESIGN.samples
    )
    actual = collect_rows(result)
    assert sorted(row[:2] for row in actual) == sorted(values_by_sample)
    for study_id, name, n, *quartiles in actual:
        values = sorted(
            value for value in values_by_sample[study_id, name] if value is not None
        )
        assert n == len(values)
        for prob, quartile in zip((0.25, 0.5, 0.75), quartiles):
            allowed = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - prob * n) <= 0.01 * n + 1
            ]
            assert quartile in (allowed or [None])


@parametrize_queries("approx_fdr")
def test_approx_fdr(result, data_dir):
    exact = fetch_sql_records(data_dir, "fdr_differential_expression")
    exact = {row["row_id"]: row for row in exact if row["p_value"] is not None}
    tests_per_study = Counter(row["study_id"] for row in exact.values())
    actual = sorted(
        collect_rows(result, "study_id", "p_value", "p_adjusted", "tests", "row_id")
    )
    assert sorted(row[-1] for row in actual) == sorted(exact)
    running_max = {}
    for study_id, _, adjusted, n_tests, row_id in actual:
        q = exact[row_id]["p_adjusted"]
        assert q * (1 - 1e-7) <= adjusted <= min(1.01 * q * (1 + 1e-7), 1)
        assert n_tests == tests_per_study[study_id]
        assert adjusted >= running_max.get(study_id, 0)
        running_max[study_id] = adjusted


@parametrize_queries("approx_profile_neighbors")
def test_approx_profile_neighbors(result, data_dir):
    profiles = load_profiles(data_dir, "significant_proteins")
    expectations.assert_good_neighbors(result, profiles, recall=0.95)


@parametrize_queries("profile_clusters")
def test_profile_clusters(result, data_dir):
    profiles = load_profiles(data_dir, "significant_proteins")
    expectations.assert_good_clusters(result, profiles)


@parametrize_queries("approx_full_dendrogram")
def test_approx_full_dendrogram(result, data_dir):
    trees = expectations.get_leaves_by_study(result)
    profiles = load_profiles(data_dir, "significant_proteins")
    assert trees.keys() == profiles.keys()
    for study_id, (leaves, heights) in trees.items():
        ids = sorted(profiles[study_id])
        assert sorted(leaves) == ids
        if len(ids) <= 100:
            points = np.array([profiles[study_id][i] for i in ids])
            merges, leaf_order = brute_force.average_linkage(points, power=2)
            assert leaves == [ids[leaf] for leaf in leaf_order]
            assert sorted(heights) == pytest.approx(
                [m[2] ** 0.5 for m in merges], abs=1e-8
            )


@parametrize_queries("ranked_pathway_scores")
def test_ranked_pathway_scores(result, data_dir):
    gene_rows = [
        row
        for row in fetch_sql_records(data_dir, "gene_mentions")
        if row["log2fc"] is not None
    ]
    log2fc_by_study = defaultdict(dict)
    for row in sorted(gene_rows, key=lambda row: (-abs(row["log2fc"]), row["row_id"])):
        log2fc_by_study[row["study_id"]].setdefault(row["gene"], row["log2fc"])
    pathways = defaultdict(lambda: defaultdict(set))
    for library, organism, term, gene in fetch_sql_rows(data_dir, "term_members")[1]:
        if library == "pathway":
            pathways[organism][term].add(gene)

    p_values = {row[:3]: row[-1] for row in collect_rows(result)}
    rng, expected = np.random.default_rng(0), []
    for (study_id, log2fc), (organism, terms) in product(
        log2fc_by_study.items(), pathways.items()
    ):
        genes = sorted(
            log2fc.keys() & set().union(*terms.values()), key=lambda g: (-log2fc[g], g)
        )
        weights = np.abs([log2fc[gene] for gene in genes])
        for term, members in sorted(terms.items()):
            member_mask = np.array([gene in members for gene in genes])
            if 0 < member_mask.sum() < len(genes):
                score, peak_index = brute_force.running_sum_extreme(
                    weights, member_mask
                )
                leading_edge = (
                    genes[peak_index + 1 :] if score < 0 else genes[: peak_index + 1]
                )
                leading_edge = ";".join(
                    gene for gene in leading_edge if gene in members
                )
                expected.append(
                    (
                        study_id,
                        organism,
                        term,
                        int(member_mask.sum()),
                        score,
                        leading_edge,
                    )
                )
                if len(expected) % (len(p_values) // 25 + 1) == 0:
                    permutations = (rng.permutation(member_mask) for _ in range(2000))
                    null_scores = [
                        brute_force.running_sum_extreme(weights, mask)[0]
                        for mask in permutations
                    ]
                    p = np.mean(np.abs(null_scores).round(9) >= round(abs(score), 9))
                    assert (
                        abs(p_values[study_id, organism, term] - p)
                        <= 0.004 + 0.15 * p**0.5
                    )
    assert_same_rows(collect_rows(result.drop("p_value")), expected)
    assert all(0 < p <= 1 for p in p_values.values())
