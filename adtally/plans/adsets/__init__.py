"""Ad-set and campaign performance reports."""
