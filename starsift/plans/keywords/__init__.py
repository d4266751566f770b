"""Terms and keywords per bank."""
