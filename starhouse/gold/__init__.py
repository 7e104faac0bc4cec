"""Gold layer: a star schema with a sales fact table and customer and product dimensions."""
