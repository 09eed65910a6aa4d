-- The panels from the snapshots.
WITH deliveries AS ${snapshot_delivery}, sellers AS ${snapshot_sellers}
SELECT * FROM ${panels}
