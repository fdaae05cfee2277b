SELECT own.site_id, feature_name, own.mean AS slope, sqrt(own.noise_variance * own.variance) AS std_error,
       fleet.mean AS fleet_slope
FROM pooled_posteriors own JOIN pooled_posteriors fleet USING (feature_name)
WHERE own.site_id IS NOT NULL AND fleet.site_id IS NULL
