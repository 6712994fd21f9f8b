complete_carts AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL AND userid IS NOT NULL AND total IS NOT NULL
      AND len([line FOR line IN products IF line.id IS NULL OR line.quantity IS NULL OR line.price IS NULL]) = 0
)
