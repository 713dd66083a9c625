"""Jobs: functions of (spark, base_dir) that read the wallet tables and compose
operators into the analyses a data team runs."""
