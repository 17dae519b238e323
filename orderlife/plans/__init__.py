"""Jobs over an input folder of raw tables, and the stored batch pipeline."""
