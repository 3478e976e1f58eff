SELECT count(*) FILTER (WHERE stage_gate IS DISTINCT FROM 'SG10') AS pending_vessel_sailed FROM logistics
