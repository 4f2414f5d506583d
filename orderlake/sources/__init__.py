"""Input readers, landing-folder parsing and the sample order generator."""
