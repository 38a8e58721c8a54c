"""End-to-end jobs composed from the operators: requests in, receipts out."""
