"""Reports on analysed reviews."""
