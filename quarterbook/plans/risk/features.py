"""Features, labels and explanation baselines for the distress model. These jobs do not need a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import distress
from quarterbook.sources.data_folder import DataFolder


def distress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight financial ratios that the distress model trains on."""
    return distress.features(DataFolder(spark, data_dir).kpis())


def distress_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the solvency score and rule-based risk label for every stored filing."""
    return distress.labels(DataFolder(spark, data_dir).kpis())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings in each risk class and derive balanced class weights."""
    return distress.class_balance(distress_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 split of the labelled filings, stratified by risk class."""
    return distress.stratified_split(distress_labels(spark, data_dir).drop("z_score"))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model inputs for each company's latest filing, with the defaults used at scoring time."""
    features_df = distress.latest_serving_inputs(DataFolder(spark, data_dir).kpis())
    return features_df.select("company_name", "filing_id", *distress.FEATURES)


def feature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact market-wide median and spread, used as the baseline for explaining scores."""
    return distress.baselines(DataFolder(spark, data_dir).kpis())


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's market-wide median, for when the exact baseline is too expensive."""
    return distress.approximate_medians(DataFolder(spark, data_dir).kpis())
