import math

import pytest
from pyspark.sql import functions as F

from paylens.functions.fields import dispute_label
from paylens.operators import sampling
from paylens.queries import samples
from paylens.schemas import LABEL, RECORD_ID
from paylens.sources.tables import read_general
from tests.comparing import assert_same_rows

SAMPLERS_BY_FRACTION = {
    0.01: sampling.sample_rows,
    0.1: lambda df, **options: sampling.sample_by_class(
        df, {0: 0.1, 1: 0.1}, **options
    ),
    0.7: lambda df, **options: sampling.split(df, **options)[0],
}


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    columns = (
        RECORD_ID,
        "program_year",
        "recipient_state",
        dispute_label().alias(LABEL),
    )
    return read_general(spark, data_dir).select(*columns, F.lit(0).alias("everything"))


@pytest.mark.parametrize("chance", SAMPLERS_BY_FRACTION)
def test_id_sampling_rate_is_uniform_across_subgroups(labelled, chance):
    population_pdf = labelled.toPandas().fillna("?")
    sample_pdf = SAMPLERS_BY_FRACTION[chance](labelled).toPandas().fillna("?")
    for column in ("everything", "program_year", "recipient_state", LABEL):
        sample_counts = sample_pdf.groupby(column)[RECORD_ID].nunique()
        for value, n in population_pdf.groupby(column)[RECORD_ID].nunique().items():
            five_sigma = 5 * math.sqrt(chance * (1 - chance) * n)
            assert abs(sample_counts.get(value, 0) - chance * n) <= five_sigma + 3


@pytest.mark.parametrize("chance", SAMPLERS_BY_FRACTION)
def test_sample_depends_on_seed_but_not_partitioning(labelled, chance):
    sampler = SAMPLERS_BY_FRACTION[chance]
    sampled_rows = sampler(labelled).collect()
    assert_same_rows(sampler(labelled.repartition(7).checkpoint()), sampled_rows)
    assert set(sampler(labelled, seed=1).collect()) != set(sampled_rows)


@pytest.mark.parametrize("chance", SAMPLERS_BY_FRACTION)
def test_sample_includes_all_rows_for_each_sampled_id(labelled, chance):
    sampled_rows = SAMPLERS_BY_FRACTION[chance](labelled).collect()
    ids = {row.record_id for row in sampled_rows}
    assert_same_rows(
        sampled_rows, [row for row in labelled.collect() if row.record_id in ids]
    )


def test_train_test_split_is_complete_and_disjoint(spark, data_dir, labelled):
    split_df = samples.train_test_split(spark, data_dir)
    split_counts_df = split_df.groupBy(RECORD_ID).agg(
        F.count_distinct("side").alias("n")
    )
    assert split_counts_df.where("n > 1").isEmpty()
    for split, df in zip(("train", "test"), sampling.split(labelled)):
        assert_same_rows(
            split_df.where(split_df.side == split).select(RECORD_ID),
            df.select(RECORD_ID),
        )
    assert split_df.count() == labelled.count()


def test_downsampling_keeps_every_disputed_payment(spark, data_dir, labelled):
    sample_counts = dict(
        samples.downsample_undisputed(spark, data_dir).groupBy(LABEL).count().collect()
    )
    class_counts = dict(labelled.groupBy(LABEL).count().collect())
    assert sample_counts[1] == class_counts[1]
    assert sample_counts[0] == pytest.approx(class_counts[0] / 10, rel=0.15)


def test_sample_and_split_are_independent_with_same_seed(spark, data_dir):
    sample_df = samples.sample_payments(spark, data_dir)
    train_df, _ = sampling.split(sample_df)
    assert 0.55 < train_df.count() / sample_df.count() < 0.85


def test_sample_rows_handles_boundary_and_out_of_range_fractions(labelled):
    assert sampling.sample_rows(labelled, 0).isEmpty()
    assert sampling.sample_rows(labelled, 1).count() == labelled.count()
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.sample_rows(labelled, 10)
