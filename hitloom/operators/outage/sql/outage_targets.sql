SELECT website_id, hour_start, lost_fraction, trend_factor, target_events FROM {{lost_hours}}
