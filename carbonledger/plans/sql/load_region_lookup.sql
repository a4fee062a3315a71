SELECT region_id, provider, geographic_zone, timezone FROM region_lookup
