"""SQL fragments shared by multiple queries."""
