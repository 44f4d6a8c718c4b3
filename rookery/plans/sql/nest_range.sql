SELECT Event, Month, KeyID, {'Min': MinGameID, 'Max': MaxGameID} AS Range FROM month_keys
