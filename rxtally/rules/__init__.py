"""Business rules for planning: rep tiers, demand factors, targets, assignments and defect injection."""
