"""Document filters for toxicity, quality and license."""
