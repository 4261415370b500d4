"""The analysis as composable plans: consolidate the shards, build the master
and clean tables, and report on them."""
