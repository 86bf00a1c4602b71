-- One row per cut window of the shop calendar.
WITH c AS ({shop_calendar})
SELECT ds_kind, cut_no, anchor_dt, "window", lookback,
       CAST(CASE WHEN "window" = 'label' THEN anchor_dt - 61 ELSE anchor_dt - 93 - lookback END AS DATE) AS start_dt,
       CAST(CASE WHEN "window" = 'label' THEN anchor_dt ELSE anchor_dt - 93 END AS DATE) AS end_dt
FROM c
