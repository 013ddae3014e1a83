"""Jobs that merge tagged metric samples into stats rows, roll them up and audit them."""
