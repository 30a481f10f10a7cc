"""Labelled site names for the URL filter, one per line, made up from common words."""

UNWANTED = """
online casino
casino bonus slots
casino win
poker win money
free bets
sports bets odds
betting tips win
lottery jackpot win
cheap pills
cheap viagra pills
diet pills online
pharmacy pills cheap
replica watches cheap
ads track
ads banner server
ads click track
popup ads
tracker pixel ads
spam farm
spam mail bulk
link farm
seo backlinks farm
adult cams
adult porn videos
adult sex dating
xxx porn
nude sex cams
payday loans fast
fast cash loans
free money cash
crypto doubler money
warez crack
keygen crack serial
torrent warez
phishing login verify
malware exe
gift card generator free
win free prize
escort adult
gambling slots
"""

WANTED = """
city library
public library books
daily news
world news politics
weather forecast
university research
school of science
history museum
art museum
health clinic
hospital health advice
family recipes
kitchen recipes
travel guide
mountain travel
open source docs
software docs
free software
music blog
photo blog
garden plants
farm animals
dairy farm
sports club
football results
track and field
city council
government services
online encyclopedia
language dictionary
math lessons online
chess club
book reviews
film reviews
local history
bird watching
bike repair
car repair forum
developer forum
computer science
physics journal
medical journal
law review
job board
train timetable
national park
community theatre
parents forum
home page
contact about help
"""
