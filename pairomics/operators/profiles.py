"""Standardised (z-score) protein profiles across samples."""

from itertools import combinations

from pyspark.sql import DataFrame

from pairomics.functions.expressions import (
    add_columns,
    literal,
    quoted,
    explode_rows,
    aggregate_by,
)
from pairomics.functions.numeric import all_equal, double_columns, finite, is_present
from pairomics.settings import DEFAULT_DESIGN, STUDY_KEYS, Design, Keys


def label_rows(proteins: DataFrame) -> DataFrame:
    """Append ``row_label``: ``gene``, falling back to ``protein_id`` if it is null or empty."""
    return add_columns(proteins, row_label="IF(gene != '', gene, protein_id)")


def sample_matrix(intensities: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Unpivot the replicate columns to one row per protein and sample, with ``sample_label``,
    ``cohort``, ``replicate`` and ``intensity``.
    """
    samples = zip(
        design.sample_labels,
        design.cohorts,
        design.replicates,
        double_columns(design.samples),
    )
    rows = [
        {
            "sample_label": literal(label),
            "cohort": literal(cohort),
            "replicate": literal(replicate),
            "intensity": finite(value),
        }
        for label, cohort, replicate, value in samples
    ]
    return intensities.selectExpr("*", explode_rows(rows)).drop(*design.samples)


def zscore_column_names(design: Design) -> list[str]:
    """Return the names of the columns that :func:`row_zscores` appends."""
    return [f"z_{sample}" for sample in design.samples]


def row_zscores(
    intensities: DataFrame,
    design: Design = DEFAULT_DESIGN,
    constant_as_zero: bool = False,
) -> DataFrame:
    """Append row-wise z-scores, using each row's mean and population standard deviation.

    All z-scores are null for an incomplete row, and for a constant one unless ``constant_as_zero``.
    """
    values = double_columns(design.samples)
    deviations = {f"_gap{i}": f"{value} - _center" for i, value in enumerate(values)}
    scores = [f"try_divide({dev}, _scale)" for dev in deviations]
    if constant_as_zero:
        scores = [
            f"coalesce({score}, IF({_is_complete_sql(design)}, 0d, NULL))"
            for score in scores
        ]
    return add_columns(
        intensities,
        _center=f"IF({_has_variance_sql(design)}, ({' + '.join(values)}) / {len(values)}, NULL)",
        **deviations,
        _scale=f"sqrt(({' + '.join(f'{dev} * {dev}' for dev in deviations)}) / {len(values)})",
        **dict(zip(zscore_column_names(design), scores)),
    )


def standardize_rows(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Keep complete, non-constant rows and append their z-scores."""
    return row_zscores(intensities.filter(_has_variance_sql(design)), design)


def build_z_profiles(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Keep complete, non-constant rows and append their z-scores as the array ``profile``."""
    z_cols = zscore_column_names(design)
    profile = f"array({', '.join(map(quoted, z_cols))})"
    return add_columns(standardize_rows(intensities, design), profile=profile).drop(
        *z_cols
    )


def build_z_profiles_from_arrays(records: DataFrame) -> DataFrame:
    """Compute :func:`build_z_profiles` from the intensity arrays ``control`` and ``case``."""
    concatenated = add_columns(records, cells="concat(control, `case`)")
    has_variance = "forall(cells, cell -> cell IS NOT NULL) AND array_min(cells) < array_max(cells)"
    return add_columns(
        concatenated.filter(has_variance),
        _center="aggregate(cells, 0d, (total, cell) -> total + cell) / size(cells)",
        _squares="aggregate(cells, 0d, (total, cell) -> total + pow(cell - _center, 2))",
        _scales="array_repeat(sqrt(_squares / size(cells)), size(cells))",
        profile="zip_with(cells, _scales, (cell, scale) -> try_divide(cell - _center, scale))",
    ).drop("cells")


def _is_complete_sql(design: Design) -> str:
    return " AND ".join(map(is_present, double_columns(design.samples)))


def _has_variance_sql(design: Design) -> str:
    return f"{_is_complete_sql(design)} AND NOT {all_equal(double_columns(design.samples))}"


def sample_distances(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Compute the Euclidean ``distance`` of each sample pair over all standardised ``proteins``."""
    z = dict(zip(design.samples, map(quoted, zscore_column_names(design))))
    sums, rows = {}, []
    for i, (a, b) in enumerate(combinations(design.samples, 2)):
        sums[f"sum{i}"] = f"sum(({z[a]} - {z[b]}) * ({z[a]} - {z[b]}))"
        pair = {"sample_a": literal(a), "sample_b": literal(b)}
        rows.append({**pair, "proteins": "used", "distance": f"sqrt(sum{i})"})
    totals = aggregate_by(
        standardize_rows(intensities, design), by, used="count(*)", **sums
    )
    return totals.selectExpr(*by, explode_rows(rows))
