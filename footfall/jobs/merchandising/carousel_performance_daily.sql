-- uses: carousel_performance
SELECT * FROM carousel_performance
