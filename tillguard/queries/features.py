"""Feature engineering and feature monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.plans import features, requests
from tillguard.sources.tables import DataFolder


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour, six-hour bucket and six features of every scorable transaction."""
    return features.feature_vectors(DataFolder(spark, data_dir).read("transactions"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of delivered transactions with a scaler fitted on the history."""
    data = DataFolder(spark, data_dir)
    return features.scale_deliveries(
        data.read("tx_batches"), features.fit_scaler(data.read("transactions"))
    )


def scaler_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's scaler with one fitted on the current history."""
    data = DataFolder(spark, data_dir)
    return features.scaler_staleness(
        data.models.table(), features.fit_scaler(data.read("transactions"))
    )


def split_train_validation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transaction ids deterministically into train, validation and test sets (56/14/30)."""
    return features.split_by_id(DataFolder(spark, data_dir).read("transactions"))


def fraud_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift per hour and six-hour bucket."""
    return features.fraud_by_time_of_day(
        DataFolder(spark, data_dir).read("transactions")
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC as a baseline for models."""
    return features.single_feature_auc(DataFolder(spark, data_dir).read("transactions"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in delivered transactions relative to the history."""
    data = DataFolder(spark, data_dir)
    return features.feature_drift(data.read("transactions"), data.read("tx_batches"))


def request_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring requests whose features differ from those of the delivered transaction."""
    data = DataFolder(spark, data_dir)
    return requests.feature_skew(
        data.read("api_requests"), data.read("tx_batches"), data.models.load()
    )
