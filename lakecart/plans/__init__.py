"""End-to-end pipelines: order curation and the customer 360 build."""
