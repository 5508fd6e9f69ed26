"""Jobs that process members' purchase history CSV exports."""
