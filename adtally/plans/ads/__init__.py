"""Ad-level performance reports."""
