"""Payment behaviour models. Each is trained only on data available before its cutoff date."""
