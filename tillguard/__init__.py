"""Card-payment fraud detection on Apache Spark: cleaning, training, evaluation and real-time scoring."""

__version__ = "0.1.0"
