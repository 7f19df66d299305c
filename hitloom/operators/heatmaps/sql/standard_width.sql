-- The standard width nearest to the enclosing query's `viewport_w`.
list_min([(abs(w - viewport_w::BIGINT), w) FOR w IN [320, 375, 425, 768, 1024, 1440, 1920]])[2]
