SELECT run_id, threshold, coalesce(best.tp, 0) AS tp, coalesce(best.fp, 0) AS fp,
    best.tp / (best.tp + best.fp) AS precision, coalesce(best.tp / n_fraud, 0) AS recall
FROM (SELECT DISTINCT run_id FROM $judged_scores) LEFT JOIN $best_points best USING (run_id)
