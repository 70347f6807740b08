-- uses: state_weather
SELECT * FROM state_weather
