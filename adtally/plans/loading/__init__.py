"""Load, validate and delete the campaigns, products and facts that the reports are built on."""
