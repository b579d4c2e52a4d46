"""Table specs and the jobs built on them: bronze, silver and gold layers, the daily
refresh, audits of the staged data and reports over the layers."""
