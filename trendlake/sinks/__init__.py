"""Writers for the forms results are published in."""
