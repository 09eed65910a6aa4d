-- The BI measures with no slicer set.
SELECT n_rows, late_rate, mean_review, review_on_time - review_late AS review_impact
FROM ${headline_kpis}
