SELECT run_id, threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(n_fraud, 0) AS recall,
    fp / nullif(n_good, 0) AS false_positive_rate
FROM $curve_points
