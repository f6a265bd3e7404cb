"""Models fitted to generated data to explain or correct its errors."""
